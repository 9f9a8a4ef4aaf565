WITH runs(run_date, received_through, last_year) AS (
    VALUES (DATE '2025-01-01', DATE '2025-01-01', 2029),
           (DATE '2025-04-01', DATE '2025-04-01', 2030),
           (DATE '2025-07-09', DATE '9999-12-31', 2030)
), known AS (
    SELECT DISTINCT run_date, source_name, id
    FROM runs JOIN $delivered_ids ON extract_date <= received_through
    UNION ALL
    SELECT run_date, 'years', unnest(generate_series(2020, last_year))::VARCHAR FROM runs
    UNION ALL
    SELECT DISTINCT extract_date, 'holders of the day', customer_id::VARCHAR FROM policyholders
), holders AS (
    SELECT run_date, policy_id, arg_max_null(customer_id, extract_date) AS holder
    FROM runs JOIN policies ON extract_date <= received_through
    GROUP BY ALL
), newest_claims AS (
    SELECT * FROM runs JOIN claims ON extract_date <= received_through
    QUALIFY row_number() OVER (PARTITION BY run_date, claim_id ORDER BY extract_date DESC) = 1
), records(run_date, fact_name, id, policy, customer, employee, product, day) AS (
    SELECT DISTINCT run_date, 'registration', policy_id, policy_id, customer_id, NULL::BIGINT,
           product_id, start_date
    FROM runs JOIN policies ON extract_date = run_date
    UNION ALL
    SELECT run_date, 'claim', claim_id, policy_id, holder, NULL, NULL, claim_date
    FROM newest_claims LEFT JOIN holders USING (run_date, policy_id)
    UNION ALL
    SELECT run_date, 'investment', investment_id, policy_id, holder, NULL, NULL, investment_date
    FROM (FROM runs, investments) LEFT JOIN holders USING (run_date, policy_id)
    UNION ALL
    SELECT DISTINCT run_date, 'sales_activity', activity_id, NULL, customer_id, employee_id,
           product_id, activity_date
    FROM runs JOIN sales_activities ON extract_date <= received_through
    UNION ALL
    SELECT DISTINCT run_date, 'customer_service', service_id, NULL, customer_id, employee_id,
           NULL, interaction_date::DATE
    FROM runs JOIN service_interactions ON extract_date <= received_through
), required AS (
    SELECT run_date, fact_name, unnest(lookups) AS lookup
    FROM runs, (VALUES ('registration', ['customer', 'product', 'date', 'policy']),
                       ('claim', ['policy', 'customer', 'date']),
                       ('investment', ['policy', 'customer', 'date']),
                       ('sales_activity', ['employee', 'customer', 'product', 'date']),
                       ('customer_service', ['customer', 'employee', 'date'])
               ) AS facts(fact_name, lookups)
), sought AS (
    SELECT run_date, fact_name, lookup, id,
           CASE lookup
               WHEN 'policy' THEN ['policies', policy]
               WHEN 'employee' THEN ['employees', employee::VARCHAR]
               WHEN 'product' THEN ['products', product::VARCHAR]
               WHEN 'date' THEN ['years', year(day)::VARCHAR]
               ELSE [IF(fact_name = 'registration', 'holders of the day', 'policyholders'),
                     customer::VARCHAR]
           END AS entry
    FROM required LEFT JOIN records USING (run_date, fact_name)
), tests AS (
    SELECT s.*, k.id IS NULL AS missed,
           bool_or(k.id IS NULL) OVER (PARTITION BY s.run_date, fact_name, s.id) AS rejected
    FROM sought s
    LEFT JOIN known k ON k.run_date = s.run_date AND source_name = entry[1] AND k.id = entry[2]
)
SELECT fact_name, lookup, count(id) AS rows_in, count(id) FILTER (missed) AS misses,
       count(id) FILTER (rejected) AS rows_rejected, count(id) FILTER (NOT rejected) AS rows_kept,
       run_date
FROM tests
GROUP BY ALL

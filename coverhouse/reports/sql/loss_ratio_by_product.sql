WITH years AS (
    SELECT y::INT AS year_actual, make_date(y, 1, 1) AS first_day,
           least(make_date(y, 12, 31), DATE '2025-07-09') AS last_day
    FROM generate_series(2020, 2025) series(y)
), entries AS (
    SELECT product_id, year_actual,
           premium * (least(end_date, last_day) - greatest(start_date, first_day) + 1) AS earned,
           NULL AS approved_amount
    FROM $latest_policies JOIN years ON start_date <= last_day AND end_date >= first_day
    WHERE premium IS NOT NULL AND start_date <= end_date
    UNION ALL
    SELECT product_id, year(claim_date)::INT, NULL, approved_amount
    FROM $latest_claims c JOIN $latest_policies USING (policy_id)
    WHERE c.status IN ('Approved', 'Paid') AND approved_amount IS NOT NULL
      AND claim_date BETWEEN DATE '2020-01-01' AND DATE '2025-07-09'
)
SELECT product_id, year_actual, coalesce(sum(earned), 0)::DOUBLE / 365 AS earned_premium,
       count(approved_amount) AS loss_count, coalesce(sum(approved_amount), 0) AS incurred,
       IF(earned_premium > 0, incurred / earned_premium, NULL) AS loss_ratio
FROM entries
GROUP BY product_id, year_actual

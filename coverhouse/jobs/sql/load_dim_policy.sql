-- Without the three surrogate keys, whose values are free.
WITH openings AS (
    SELECT *, [customer_id::VARCHAR, product_id::VARCHAR, start_date::VARCHAR,
               end_date::VARCHAR] AS state
    FROM (SELECT DISTINCT * FROM policies)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY policy_id ORDER BY extract_date)
), versions AS (
    SELECT * EXCLUDE (state),
           lead(extract_date) OVER (PARTITION BY policy_id ORDER BY extract_date) AS closed_on,
           coalesce(closed_on, DATE '9999-12-31') AS until
    FROM openings
)
SELECT policy_id, customer_id, product_id,
       (SELECT max(c.valid_from) FROM $load_dim_customer c
        WHERE c.customer_id = v.customer_id AND c.valid_from < v.until) AS customer_from,
       (SELECT max(p.valid_from) FROM $load_dim_product p
        WHERE p.product_id = v.product_id AND p.valid_from < v.until) AS product_from,
       start_date, end_date,
       (SELECT arg_max_null(p.status, p.extract_date) FROM policies p
        WHERE p.policy_id = v.policy_id AND p.extract_date < v.until) AS status,
       CASE WHEN start_date > extract_date THEN 'Future'
            WHEN extract_date BETWEEN start_date AND end_date THEN 'Active'
            WHEN end_date < extract_date THEN 'Expired' ELSE 'Unknown' END AS policy_status,
       (end_date - start_date)::INT AS duration_days,
       extract_date AS valid_from, closed_on AS valid_to, closed_on IS NULL AS is_current,
       strftime(extract_date, 'POLICY_LOAD_%Y%m%d_010000') AS batch_id
FROM versions v

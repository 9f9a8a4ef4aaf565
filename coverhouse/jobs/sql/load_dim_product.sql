-- Without product_key, whose values are free.
WITH openings AS (
    SELECT *, [product_name, product_type, benefits, base_premium::VARCHAR] AS state
    FROM (SELECT DISTINCT * FROM products)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY extract_date)
)
SELECT product_id, product_name, product_type, benefits, base_premium,
       CASE WHEN base_premium IS NULL THEN 'Unknown' WHEN base_premium < 500000 THEN 'Low'
            WHEN base_premium < 2000000 THEN 'Medium' ELSE 'High' END AS premium_tier,
       extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY product_id ORDER BY extract_date) AS valid_to,
       valid_to IS NULL AS is_current,
       strftime(extract_date, 'PROD_LOAD_%Y%m%d_010000') AS batch_id
FROM openings

WITH every_extract AS (
    SELECT i.policy_id, d.extract_date, p.customer_id, p.product_id, p.start_date, p.end_date,
           p.policy_id IS NOT NULL AS present,
           [present::VARCHAR, p.customer_id::VARCHAR, p.product_id::VARCHAR, p.start_date::VARCHAR,
            p.end_date::VARCHAR] AS state
    FROM (SELECT policy_id, min(extract_date) AS first_seen FROM policies GROUP BY policy_id) i
    JOIN (SELECT DISTINCT extract_date FROM policies) d ON d.extract_date >= i.first_seen
    LEFT JOIN (SELECT DISTINCT * FROM policies) p
           ON p.policy_id = i.policy_id AND p.extract_date = d.extract_date
), turns AS (
    SELECT * FROM every_extract
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY policy_id ORDER BY extract_date)
)
SELECT policy_id, customer_id, product_id, start_date, end_date, extract_date AS valid_from,
       lead(extract_date) OVER w AS valid_to, valid_to IS NULL AS is_current,
       CASE lead(present) OVER w WHEN true THEN 'changed' WHEN false THEN 'missing' END
           AS close_reason
FROM turns
WINDOW w AS (PARTITION BY policy_id ORDER BY extract_date)
QUALIFY present

-- The history of all extracts, beside the days on which versions open without the missed one.
WITH before AS (
    SELECT customer_id, extract_date AS former_from,
           [customer_name, birth_date::VARCHAR, address, coalesce(referral_code, ''),
            signup_date::VARCHAR] AS state
    FROM (SELECT DISTINCT * FROM policyholders WHERE extract_date != DATE '2025-01-01')
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
SELECT v.* EXCLUDE (batch_id), former_from
FROM $load_dim_customer v
LEFT JOIN before b ON b.customer_id = v.customer_id AND former_from >= valid_from
                  AND former_from < coalesce(valid_to, DATE '9999-12-31')

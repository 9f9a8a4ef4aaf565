-- Without customer_key, whose values are free.
WITH openings AS (
    SELECT *, [customer_name, birth_date::VARCHAR, address, coalesce(referral_code, ''),
               signup_date::VARCHAR] AS state
    FROM (SELECT DISTINCT * FROM policyholders)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
SELECT customer_id, customer_name, birth_date, address, referral_code, signup_date,
       (year(extract_date) - year(birth_date)
        - (strftime(extract_date, '%m%d') < strftime(birth_date, '%m%d'))::INT)::INT AS age,
       (extract_date - signup_date)::INT AS tenure_days,
       extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS valid_to,
       valid_to IS NULL AS is_current,
       strftime(extract_date, 'CUST_LOAD_%Y%m%d_010000') AS batch_id
FROM openings

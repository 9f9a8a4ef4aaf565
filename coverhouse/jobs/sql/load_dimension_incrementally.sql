-- Without customer_key, whose values are free.
WITH deliveries AS (
    SELECT *, 1 AS delivery FROM policyholders UNION SELECT *, 2 FROM policyholder_redeliveries
), openings AS (
    SELECT *, [customer_name, birth_date::VARCHAR, address, coalesce(referral_code, ''),
               signup_date::VARCHAR] AS state
    FROM deliveries
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY customer_id ORDER BY extract_date, delivery)
)
SELECT customer_id, customer_name, birth_date, address, referral_code, signup_date,
       (year(extract_date) - year(birth_date)
        - (strftime(extract_date, '%m%d') < strftime(birth_date, '%m%d'))::INT)::INT AS age,
       (extract_date - signup_date)::INT AS tenure_days, extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date, delivery)
           AS valid_to,
       valid_to IS NULL AS is_current, delivery
FROM openings

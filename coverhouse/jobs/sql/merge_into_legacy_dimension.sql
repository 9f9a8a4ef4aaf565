-- Without customer_key, whose values are free for new versions.
WITH incoming AS (
    SELECT DISTINCT * FROM policyholders WHERE extract_date = DATE '2025-07-09'
), changed AS (
    SELECT DISTINCT customer_id
    FROM legacy_customer_dim l JOIN incoming i USING (customer_id)
    WHERE l.is_current AND (l.customer_name IS DISTINCT FROM i.customer_name
       OR l.birth_date IS DISTINCT FROM i.birth_date OR l.address IS DISTINCT FROM i.address
       OR coalesce(l.referral_code, '') != coalesce(i.referral_code, '')
       OR l.signup_date IS DISTINCT FROM i.signup_date)
)
SELECT customer_key AS legacy_key, l.customer_id, customer_name, birth_date, address, referral_code,
       signup_date, valid_from,
       IF(l.is_current AND c.customer_id IS NOT NULL, DATE '2025-07-09', l.valid_to) AS valid_to,
       l.is_current AND c.customer_id IS NULL AS is_current
FROM legacy_customer_dim l LEFT JOIN changed c ON c.customer_id = l.customer_id
UNION ALL
SELECT NULL, customer_id, customer_name, birth_date, address, referral_code, signup_date,
       extract_date, NULL, true
FROM incoming i
WHERE customer_id IN (SELECT customer_id FROM changed)
   OR NOT EXISTS (FROM legacy_customer_dim l WHERE l.is_current AND l.customer_id = i.customer_id)

SELECT customer_key, customer_id, customer_name, birth_date, address, referral_code, signup_date,
       valid_from, IF(customer_id IS NULL, h.valid_to, next) AS valid_to,
       IF(customer_id IS NULL, h.is_current, next IS NULL) AS is_current,
       CASE WHEN customer_id IS NULL THEN 'quarantined'
            WHEN h.valid_to IS DISTINCT FROM next OR h.is_current != (next IS NULL) THEN 'repaired'
            ELSE 'kept' END AS action
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key)
                  AS next
    FROM legacy_customer_dim
) h

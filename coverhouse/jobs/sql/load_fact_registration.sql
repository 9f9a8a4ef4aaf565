-- Without the surrogate keys of versioned dimensions, whose values are free.
SELECT DISTINCT policy_id, customer_id, product_id, start_date,
       strftime(start_date, '%Y%m%d')::INT AS time_key, premium AS premium_amount, sum_assured,
       (year(end_date) - year(start_date))::INT AS policy_term,
       referral_code IS NOT NULL AS referral_flag, 'REG_FACT_20250709_020000' AS batch_id
FROM policies JOIN policyholders USING (customer_id, extract_date)
WHERE extract_date = DATE '2025-07-09' AND product_id IN (SELECT product_id FROM products)
  AND year(start_date) BETWEEN 2020 AND 2030

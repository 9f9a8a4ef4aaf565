SELECT (floor(age / 10) * 10)::INT AS age_group, count(DISTINCT customer_id) AS customer_count,
       count(policy_id) AS policy_count, sum(premium_amount) AS total_premium,
       avg(premium_amount) AS avg_premium_per_customer, sum(sum_assured) AS total_sum_assured,
       avg(tenure_days) AS avg_customer_tenure_days
FROM $load_dim_customer LEFT JOIN $load_fact_registration USING (customer_id)
WHERE is_current
GROUP BY ALL

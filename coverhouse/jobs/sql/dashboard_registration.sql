SELECT year(start_date)::INT AS year_actual, monthname(start_date) AS month_name, product_name,
       product_type, premium_tier, count(*) AS total_registrations,
       sum(premium_amount) AS total_premium, sum(sum_assured) AS total_sum_assured,
       avg(premium_amount) AS avg_premium, count(*) FILTER (referral_flag) AS referral_count
FROM $load_fact_registration JOIN $load_dim_product USING (product_id)
WHERE is_current AND start_date >= DATE '2024-07-09'
GROUP BY ALL

SELECT year(claim_date)::INT AS year_actual, monthname(claim_date) AS month_name, claim_type,
       product_name, product_type, count(*) AS total_claims,
       sum(claim_amount) AS total_claim_amount, sum(approved_amount) AS total_approved_amount,
       avg(processing_days) AS avg_processing_days,
       count(*) FILTER (rejection_flag) AS rejected_claims,
       100 * avg(rejection_flag::INT) AS rejection_rate
FROM $load_fact_claim
JOIN $latest_policies USING (policy_id)
JOIN $latest_products USING (product_id)
WHERE claim_date >= DATE '2024-07-09'
GROUP BY ALL

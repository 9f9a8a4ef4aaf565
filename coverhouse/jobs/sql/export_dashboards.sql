WITH counted AS (
    SELECT 'registration' AS dashboard, start_date AS day,
           [product_name, product_type, premium_tier] AS labels
    FROM $load_fact_registration JOIN $load_dim_product USING (product_id)
    WHERE is_current
    UNION ALL
    SELECT 'customer', DATE '2025-07-09', [floor(age / 10)::INT::VARCHAR]
    FROM $load_dim_customer
    WHERE is_current
    UNION ALL
    SELECT 'sales', activity_date, [department, job_title, product_name, product_type]
    FROM $load_fact_sales_activity
    JOIN $latest_employees USING (employee_id)
    JOIN $latest_products USING (product_id)
    UNION ALL
    SELECT 'claims', claim_date, [claim_type, product_name, product_type]
    FROM $load_fact_claim
    JOIN $latest_policies USING (policy_id)
    JOIN $latest_products USING (product_id)
    UNION ALL
    SELECT 'customer_service', interaction_day, [interaction_type, channel, complaint_category]
    FROM $load_fact_customer_service
    UNION ALL
    SELECT 'investment', investment_date, [investment_type, investment_status]
    FROM $load_fact_investment
)
SELECT dashboard, dashboard || '_metrics_20250709.csv' AS file_name,
       count(DISTINCT (date_trunc('month', day), labels)) FILTER (day >= DATE '2025-01-09')
           AS row_count,
       count(*) FILTER (day >= DATE '2025-01-09') AS counted_total
FROM unnest(['registration', 'customer', 'sales', 'claims', 'customer_service', 'investment'])
     names(dashboard)
LEFT JOIN counted USING (dashboard)
GROUP BY dashboard

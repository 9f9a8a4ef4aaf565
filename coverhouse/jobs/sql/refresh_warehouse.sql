SELECT 'dim_time' AS output_name, DATE '2031-01-01' - DATE '2020-01-01' AS row_count,
       NULL::BIGINT AS current_rows, NULL::DECIMAL(38, 2) AS control_total
UNION ALL SELECT 'dim_customer', count(*), count(*) FILTER (is_current), NULL
          FROM $load_dim_customer
UNION ALL SELECT 'dim_product', count(*), count(*) FILTER (is_current), NULL FROM $load_dim_product
UNION ALL SELECT 'dim_employee', count(*), count(*) FILTER (is_current), NULL
          FROM $load_dim_employee
UNION ALL SELECT 'dim_marketing_program', count(*), count(*) FILTER (is_current), NULL
          FROM $load_dim_marketing_program
UNION ALL SELECT 'dim_policy', count(*), count(*) FILTER (is_current), NULL FROM $load_dim_policy
UNION ALL SELECT 'fact_registration', count(*), NULL, sum(premium_amount)
          FROM $load_fact_registration
UNION ALL SELECT 'fact_claim', count(*), NULL, sum(claim_amount) FROM $load_fact_claim
UNION ALL SELECT 'fact_sales_activity', count(*), NULL, sum(duration_minutes)::DECIMAL(38, 2)
          FROM $load_fact_sales_activity
UNION ALL SELECT 'fact_investment', count(*), NULL, sum(amount) FROM $load_fact_investment
UNION ALL SELECT 'fact_customer_service', count(*), NULL, sum(duration_minutes)::DECIMAL(38, 2)
          FROM $load_fact_customer_service
UNION ALL SELECT 'dashboard_registration', count(*), NULL, NULL FROM $dashboard_registration
UNION ALL SELECT 'dashboard_customer', count(*), NULL, NULL FROM $dashboard_customer
UNION ALL SELECT 'dashboard_sales', count(*), NULL, NULL FROM $dashboard_sales
UNION ALL SELECT 'dashboard_claims', count(*), NULL, NULL FROM $dashboard_claims
UNION ALL SELECT 'dashboard_customer_service', count(*), NULL, NULL FROM $dashboard_customer_service
UNION ALL SELECT 'dashboard_investment', count(*), NULL, NULL FROM $dashboard_investment

WITH horizon AS (
    SELECT make_date(year(max(extract_date) - 1825), 1, 1) AS first_day,
           make_date(year(max(extract_date) + 1825), 12, 31) AS last_day
    FROM policies
)
SELECT 'dim_time' AS table_name, last_day - first_day + 1 AS row_count, first_day, last_day
FROM horizon
UNION ALL
SELECT unnest(['dim_customer', 'dim_product', 'dim_employee', 'dim_marketing_program', 'dim_policy',
               'fact_registration', 'fact_claim', 'fact_sales_activity', 'fact_investment',
               'fact_customer_service']), 0, NULL, NULL

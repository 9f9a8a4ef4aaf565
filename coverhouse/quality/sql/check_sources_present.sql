WITH delivered AS (
    SELECT 'policyholders' AS source_name, count(*) AS row_count,
           max(extract_date) AS newest_extract FROM policyholders
    UNION ALL SELECT 'products', count(*), max(extract_date) FROM products
    UNION ALL SELECT 'employees', count(*), max(extract_date) FROM employees
    UNION ALL SELECT 'marketing_programs', count(*), max(extract_date) FROM marketing_programs
    UNION ALL SELECT 'policies', count(*), max(extract_date) FROM policies
    UNION ALL SELECT 'claims', count(*), max(extract_date) FROM claims
    UNION ALL SELECT 'sales_activities', count(*), max(extract_date) FROM sales_activities
    UNION ALL SELECT 'service_interactions', count(*), max(extract_date) FROM service_interactions
    UNION ALL SELECT 'investments', count(*), NULL FROM investments
    UNION ALL SELECT 'investment_returns', count(*), max(extract_date) FROM investment_returns
)
SELECT source_name, true AS is_present, row_count, newest_extract, row_count > 0 AS is_ready
FROM delivered
UNION ALL
SELECT 'premium_payments', false, NULL, NULL, false

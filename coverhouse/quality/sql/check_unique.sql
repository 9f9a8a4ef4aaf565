WITH keys(table_name, id_value, extract_date) AS (
    SELECT 'policyholders', customer_id::VARCHAR, extract_date FROM policyholders
    UNION ALL SELECT 'products', product_id::VARCHAR, extract_date FROM products
    UNION ALL SELECT 'employees', employee_id::VARCHAR, extract_date FROM employees
    UNION ALL SELECT 'marketing_programs', program_id::VARCHAR, extract_date FROM marketing_programs
    UNION ALL SELECT 'policies', policy_id, extract_date FROM policies
    UNION ALL SELECT 'claims', claim_id, extract_date FROM claims
    UNION ALL SELECT 'sales_activities', activity_id, NULL FROM sales_activities
    UNION ALL SELECT 'service_interactions', service_id, NULL FROM service_interactions
    UNION ALL SELECT 'investments', investment_id, NULL FROM investments
    UNION ALL SELECT 'investment_returns', return_id, NULL FROM investment_returns
)
SELECT *, count(*) AS copies FROM keys GROUP BY ALL HAVING count(*) > 1

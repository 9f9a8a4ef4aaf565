-- The source, id and extract date of every delivered row that has one.
SELECT 'policyholders' AS source_name, customer_id::VARCHAR AS id, extract_date FROM policyholders
UNION ALL SELECT 'products', product_id::VARCHAR, extract_date FROM products
UNION ALL SELECT 'employees', employee_id::VARCHAR, extract_date FROM employees
UNION ALL SELECT 'marketing_programs', program_id::VARCHAR, extract_date FROM marketing_programs
UNION ALL SELECT 'policies', policy_id, extract_date FROM policies
UNION ALL SELECT 'claims', claim_id, extract_date FROM claims
UNION ALL SELECT 'sales_activities', activity_id, extract_date FROM sales_activities
UNION ALL SELECT 'service_interactions', service_id, extract_date FROM service_interactions
UNION ALL SELECT 'investment_returns', return_id, extract_date FROM investment_returns

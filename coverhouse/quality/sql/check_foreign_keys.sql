WITH refs(child_table, child_column, parent_table, value) AS (
    SELECT 'policies', unnest(['customer_id', 'product_id']), unnest(['policyholders', 'products']),
           unnest([customer_id, product_id])::VARCHAR
    FROM $latest_policies
    UNION ALL SELECT 'claims', 'policy_id', 'policies', policy_id FROM $latest_claims
    UNION ALL
    SELECT 'sales_activities', unnest(['employee_id', 'customer_id', 'product_id', 'program_id']),
           unnest(['employees', 'policyholders', 'products', 'marketing_programs']),
           unnest([employee_id, customer_id, product_id, program_id])::VARCHAR
    FROM $distinct_activities
    UNION ALL SELECT 'investments', 'policy_id', 'policies', policy_id FROM investments
    UNION ALL SELECT 'investment_returns', 'investment_id', 'investments', investment_id
    FROM (SELECT DISTINCT * FROM investment_returns)
    UNION ALL
    SELECT 'service_interactions', unnest(['customer_id', 'employee_id', 'policy_id']),
           unnest(['policyholders', 'employees', 'policies']),
           unnest([customer_id::VARCHAR, employee_id::VARCHAR, policy_id])
    FROM $distinct_interactions
), parents(parent_table, value, found) AS (
    SELECT 'policyholders', customer_id::VARCHAR, true FROM policyholders
    UNION SELECT 'products', product_id::VARCHAR, true FROM products
    UNION SELECT 'employees', employee_id::VARCHAR, true FROM employees
    UNION SELECT 'marketing_programs', program_id::VARCHAR, true FROM marketing_programs
    UNION SELECT 'policies', policy_id, true FROM policies
    UNION SELECT 'investments', investment_id, true FROM investments
)
SELECT child_table, child_column, parent_table, count(value) AS checked,
       count(value) FILTER (found IS NULL) AS orphans,
       count(DISTINCT value) FILTER (found IS NULL) AS orphan_ids
FROM refs LEFT JOIN parents USING (parent_table, value)
GROUP BY ALL

-- Every source record of every fact, its required lookups, and which of them hit.
SELECT 'registration' AS fact_name, p.policy_id AS id,
       ['customer', 'product', 'date', 'policy'] AS lookups,
       [customer_id IN (SELECT customer_id FROM policyholders
                        WHERE extract_date = DATE '2025-07-09'),
        product_id IN (SELECT product_id FROM products),
        year(start_date) BETWEEN 2020 AND 2030, true] AS hits
FROM (SELECT DISTINCT * FROM policies WHERE extract_date = DATE '2025-07-09') p
UNION ALL
SELECT 'claim', claim_id, ['policy', 'customer', 'date'],
       [p.policy_id IS NOT NULL, customer_id IN (SELECT customer_id FROM policyholders),
        year(claim_date) BETWEEN 2020 AND 2030]
FROM $latest_claims c LEFT JOIN $latest_policies p ON p.policy_id = c.policy_id
UNION ALL
SELECT 'investment', investment_id, ['policy', 'customer', 'date'],
       [p.policy_id IS NOT NULL, customer_id IN (SELECT customer_id FROM policyholders),
        year(investment_date) BETWEEN 2020 AND 2030]
FROM investments i LEFT JOIN $latest_policies p ON p.policy_id = i.policy_id
UNION ALL
SELECT 'sales_activity', activity_id, ['employee', 'customer', 'product', 'date'],
       [employee_id IN (SELECT employee_id FROM employees),
        customer_id IN (SELECT customer_id FROM policyholders),
        product_id IN (SELECT product_id FROM products),
        year(activity_date) BETWEEN 2020 AND 2030]
FROM $distinct_activities
UNION ALL
SELECT 'customer_service', service_id, ['customer', 'employee', 'date'],
       [customer_id IN (SELECT customer_id FROM policyholders),
        employee_id IN (SELECT employee_id FROM employees),
        year(interaction_date) BETWEEN 2020 AND 2030]
FROM $distinct_interactions

WITH known_customers AS (
    SELECT customer_id FROM $load_dim_customer WHERE valid_from <= DATE '2025-04-01'
), known_products AS (
    SELECT product_id FROM $load_dim_product WHERE valid_from <= DATE '2025-04-01'
), known_employees AS (
    SELECT employee_id FROM $load_dim_employee WHERE valid_from <= DATE '2025-04-01'
), known_policies AS (
    SELECT * FROM $load_dim_policy WHERE valid_from <= DATE '2025-04-01'
), held_policies AS (
    SELECT policy_id FROM known_policies
    WHERE (valid_to IS NULL OR valid_to > DATE '2025-04-01')
      AND customer_id IN (FROM known_customers)
), counts(table_name, row_count) AS (
    SELECT 'dim_time', DATE '2031-01-01' - DATE '2020-01-01'
    UNION ALL SELECT 'dim_customer', count(*) FROM known_customers
    UNION ALL SELECT 'dim_product', count(*) FROM known_products
    UNION ALL SELECT 'dim_employee', count(*) FROM known_employees
    UNION ALL SELECT 'dim_policy', count(*) FROM known_policies
    UNION ALL SELECT 'dim_marketing_program', count(*) FROM $load_dim_marketing_program
    WHERE valid_from <= DATE '2025-04-01'
    UNION ALL SELECT 'fact_registration', count(*) FROM $load_fact_registration
    WHERE policy_id IN (SELECT policy_id FROM known_policies)
      AND customer_id IN (FROM known_customers) AND product_id IN (FROM known_products)
    UNION ALL SELECT 'fact_claim', count(*) FROM $latest_claims
    WHERE policy_id IN (FROM held_policies) AND year(claim_date) BETWEEN 2020 AND 2030
    UNION ALL SELECT 'fact_investment', count(*) FROM investments
    WHERE policy_id IN (FROM held_policies) AND year(investment_date) BETWEEN 2020 AND 2030
    UNION ALL SELECT 'fact_sales_activity', count(*) FROM $load_fact_sales_activity
    WHERE employee_id IN (FROM known_employees)
      AND customer_id IN (FROM known_customers) AND product_id IN (FROM known_products)
    UNION ALL SELECT 'fact_customer_service', count(*) FROM $load_fact_customer_service
    WHERE employee_id IN (FROM known_employees) AND customer_id IN (FROM known_customers)
)
SELECT 'dimension_only' AS run_mode, table_name,
       IF(table_name LIKE 'dim%', row_count, 0) AS row_count
FROM counts
UNION ALL
SELECT 'fact_only', table_name, row_count FROM counts

WITH states(table_name, record_id, extract_date, state) AS (
    SELECT 'dim_customer', customer_id::VARCHAR, extract_date,
           [customer_name, birth_date::VARCHAR, address, nullif(referral_code, ''),
            signup_date::VARCHAR]
    FROM policyholders
    UNION
    SELECT 'dim_product', product_id::VARCHAR, extract_date,
           [product_name, product_type, benefits, base_premium::VARCHAR]
    FROM products
    UNION
    SELECT 'dim_employee', employee_id::VARCHAR, extract_date,
           [employee_name, birth_date::VARCHAR, address, job_title, department, hire_date::VARCHAR]
    FROM employees
    UNION
    SELECT 'dim_marketing_program', program_id::VARCHAR, extract_date,
           [program_name, start_date::VARCHAR, end_date::VARCHAR, target_amount::VARCHAR,
            description, program_type, budget::VARCHAR]
    FROM marketing_programs
    UNION
    SELECT 'dim_policy', policy_id, extract_date,
           [customer_id::VARCHAR, product_id::VARCHAR, start_date::VARCHAR, end_date::VARCHAR]
    FROM policies
)
SELECT table_name, record_id, extract_date
FROM states
QUALIFY extract_date = DATE '2025-01-01'
    AND extract_date < max(extract_date) OVER (PARTITION BY table_name)
    AND state IS DISTINCT FROM lag(state) OVER (PARTITION BY table_name, record_id
                                                ORDER BY extract_date)

WITH received AS (
    SELECT DISTINCT * FROM $rows_by_run JOIN $tables_fed USING (source_name)
    WHERE source_name != 'investment_returns'
), versions(table_name, id, extract_date) AS (
    SELECT 'dim_customer', customer_id::VARCHAR, valid_from FROM $load_dim_customer
    UNION ALL SELECT 'dim_product', product_id::VARCHAR, valid_from FROM $load_dim_product
    UNION ALL SELECT 'dim_employee', employee_id::VARCHAR, valid_from FROM $load_dim_employee
    UNION ALL SELECT 'dim_marketing_program', program_id::VARCHAR, valid_from
              FROM $load_dim_marketing_program
    UNION ALL SELECT 'dim_policy', policy_id, valid_from FROM $load_dim_policy
), fact_rows AS (
    SELECT 'fact_' || fact_name AS table_name, id,
           list_filter(lookups, lambda name, place: hits[place] IS NOT TRUE)[1] AS reject_reason
    FROM $fact_lookups
), traced AS (
    SELECT * FROM versions JOIN received USING (table_name, id, extract_date)
    UNION ALL BY NAME
    SELECT * FROM fact_rows JOIN received USING (table_name, id)
    QUALIFY row_number() OVER (PARTITION BY table_name, id
                               ORDER BY extract_date DESC, run_number DESC) = 1
)
SELECT table_name, id AS record_id, reject_reason, source_name, extract_date, run_number,
       IF(run_number = 1, DATE '2025-04-01', DATE '2025-07-09') AS run_date
FROM traced

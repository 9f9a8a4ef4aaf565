-- Without program_key, whose values are free.
WITH openings AS (
    SELECT *, [program_name, start_date::VARCHAR, end_date::VARCHAR, target_amount::VARCHAR,
               description, program_type, budget::VARCHAR] AS state
    FROM (SELECT DISTINCT * FROM marketing_programs)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY program_id ORDER BY extract_date)
)
SELECT program_id, program_name, start_date, end_date, target_amount, description, program_type,
       budget,
       CASE WHEN start_date > extract_date THEN 'Planned'
            WHEN extract_date BETWEEN start_date AND end_date THEN 'Active'
            WHEN end_date < extract_date THEN 'Completed' ELSE 'Unknown' END AS program_status,
       (end_date - start_date)::INT AS duration_days,
       extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY program_id ORDER BY extract_date) AS valid_to,
       valid_to IS NULL AS is_current,
       strftime(extract_date, 'MKTG_LOAD_%Y%m%d_010000') AS batch_id
FROM openings

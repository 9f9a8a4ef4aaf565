-- Without employee_key, whose values are free.
WITH openings AS (
    SELECT *, [employee_name, birth_date::VARCHAR, address, job_title, department,
               hire_date::VARCHAR] AS state
    FROM (SELECT DISTINCT * FROM employees)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY employee_id ORDER BY extract_date)
)
SELECT employee_id, employee_name, birth_date, address, job_title, department, hire_date,
       (year(extract_date) - year(birth_date)
        - (strftime(extract_date, '%m%d') < strftime(birth_date, '%m%d'))::INT)::INT AS age,
       (extract_date - hire_date)::INT AS tenure_days,
       extract_date AS valid_from,
       lead(extract_date) OVER (PARTITION BY employee_id ORDER BY extract_date) AS valid_to,
       valid_to IS NULL AS is_current,
       strftime(extract_date, 'EMP_LOAD_%Y%m%d_010000') AS batch_id
FROM openings

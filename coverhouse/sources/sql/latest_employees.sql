SELECT * FROM employees
QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY extract_date DESC) = 1

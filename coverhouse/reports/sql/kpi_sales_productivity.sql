WITH scores AS (
    SELECT employee_id, department, count(*) AS activities,
           count(*) FILTER (resulted_in_sale) AS sales_count,
           sum(duration_minutes)::BIGINT AS total_minutes,
           IF(total_minutes > 0, 60 * sales_count / total_minutes, NULL) AS sales_per_hour
    FROM $distinct_activities JOIN $latest_employees USING (employee_id)
    GROUP BY employee_id, department
)
SELECT *, IF(sales_per_hour IS NULL, NULL,
             dense_rank() OVER (PARTITION BY department ORDER BY sales_per_hour DESC))::INT
              AS department_rank
FROM scores

SELECT year(activity_date)::INT AS year_actual, monthname(activity_date) AS month_name, department,
       job_title, product_name, product_type, count(*) AS total_activities,
       count(*) FILTER (resulted_in_sale) AS total_sales,
       100 * avg(resulted_in_sale::INT) AS conversion_rate,
       avg(duration_minutes) AS avg_activity_duration
FROM $load_fact_sales_activity
JOIN $latest_employees USING (employee_id)
JOIN $latest_products USING (product_id)
WHERE activity_date >= DATE '2024-07-09'
GROUP BY ALL

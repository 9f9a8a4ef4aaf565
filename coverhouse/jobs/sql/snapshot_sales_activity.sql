SELECT snapshot_date, strftime(activity_date, '%Y%m')::INT AS event_month, count(*) AS activities,
       count(*) FILTER (resulted_in_sale) AS sales_count,
       sum(duration_minutes)::BIGINT AS total_minutes
FROM $distinct_activities a
JOIN unnest([DATE '2025-01-01', DATE '2025-04-01', DATE '2025-07-09']) days(snapshot_date)
  ON a.extract_date <= snapshot_date
WHERE year(activity_date) BETWEEN 2020 AND 2030
  AND employee_id IN (SELECT employee_id FROM employees WHERE extract_date <= snapshot_date)
  AND customer_id IN (SELECT customer_id FROM policyholders WHERE extract_date <= snapshot_date)
  AND product_id IN (SELECT product_id FROM products WHERE extract_date <= snapshot_date)
GROUP BY ALL

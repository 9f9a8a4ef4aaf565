-- Without the surrogate keys of versioned dimensions, whose values are free.
SELECT activity_id, employee_id, customer_id, product_id,
       IF(a.program_id IN (SELECT program_id FROM marketing_programs), a.program_id, NULL)
           AS program_id,
       activity_date, strftime(activity_date, '%Y%m%d')::INT AS time_key, activity_type,
       activity_channel, duration_minutes, status,
       coalesce(a.resulted_in_sale, false) AS resulted_in_sale,
       follow_up_date IS NOT NULL AS follow_up_scheduled, DATE '2025-07-09' AS snapshot_date,
       'SALES_FACT_20250709_020000' AS batch_id
FROM $distinct_activities a
WHERE employee_id IN (SELECT employee_id FROM employees)
  AND customer_id IN (SELECT customer_id FROM policyholders)
  AND product_id IN (SELECT product_id FROM products)
  AND year(activity_date) BETWEEN 2020 AND 2030

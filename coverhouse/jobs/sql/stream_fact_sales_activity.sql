WITH checked AS (
    SELECT *, CASE
        WHEN (employee_id IN (SELECT employee_id FROM employees)) IS NOT TRUE THEN 'employee'
        WHEN (customer_id IN (SELECT customer_id FROM policyholders)) IS NOT TRUE THEN 'customer'
        WHEN (product_id IN (SELECT product_id FROM products)) IS NOT TRUE THEN 'product'
        WHEN (year(activity_date) BETWEEN 2020 AND 2030) IS NOT TRUE THEN 'date'
    END AS reject_reason
    FROM $distinct_activities
)
SELECT activity_id, employee_id, customer_id, product_id, activity_date, status,
       IF(reject_reason IS NULL, resulted_in_sale IS TRUE, resulted_in_sale) AS resulted_in_sale,
       reject_reason
FROM checked

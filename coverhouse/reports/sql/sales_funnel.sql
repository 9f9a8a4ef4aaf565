WITH done AS (
    FROM sales_activities
    WHERE status = 'Completed' AND customer_id IS NOT NULL AND product_id IS NOT NULL
      AND activity_date IS NOT NULL
), contacts AS (
    SELECT customer_id, product_id, min(activity_date) AS contact_day
    FROM done WHERE activity_type = 'Initial Contact' GROUP BY ALL
), presentations AS (
    SELECT customer_id, product_id, min(activity_date) AS presentation_day
    FROM done JOIN contacts USING (customer_id, product_id)
    WHERE activity_type = 'Product Presentation' AND activity_date >= contact_day GROUP BY ALL
), signings AS (
    SELECT customer_id, product_id, min(activity_date) AS signing_day
    FROM done JOIN presentations USING (customer_id, product_id)
    WHERE activity_type = 'Contract Signing' AND activity_date >= presentation_day GROUP BY ALL
), issues AS (
    SELECT customer_id, product_id, min(start_date) AS issue_day
    FROM $latest_policies JOIN signings USING (customer_id, product_id)
    WHERE start_date >= signing_day GROUP BY ALL
)
SELECT product_id, count(*) AS contacted, count(presentation_day) AS presented,
       count(signing_day) AS signed, count(issue_day) AS issued,
       avg(issue_day - contact_day) AS avg_days_to_issue
FROM contacts
LEFT JOIN presentations USING (customer_id, product_id)
LEFT JOIN signings USING (customer_id, product_id)
LEFT JOIN issues USING (customer_id, product_id)
GROUP BY product_id

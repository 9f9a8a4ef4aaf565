SELECT activity_id, row_number() OVER (ORDER BY batch_number, activity_id) AS activity_key,
       batch_number
FROM (SELECT DISTINCT activity_id, IF(extract_date <= DATE '2025-04-01', 1, 2) AS batch_number
      FROM sales_activities)

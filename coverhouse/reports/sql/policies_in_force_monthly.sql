SELECT month_end, product_type, count(*) AS policy_count, count(DISTINCT customer_id) AS customers,
       sum(sum_assured) AS total_sum_assured
FROM $latest_policies
LEFT JOIN $latest_products USING (product_id)
JOIN (SELECT last_day(m) AS month_end
      FROM generate_series(DATE '2020-01-01', DATE '2025-06-01', INTERVAL 1 MONTH) months(m))
  ON month_end BETWEEN start_date AND end_date
GROUP BY ALL

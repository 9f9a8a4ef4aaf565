WITH totals AS (
    SELECT ['quarter', 'year', 'type', 'total']
               [1 + bit_count(grouping(product_type, year_actual, quarter_actual))] AS grain,
           product_type, year_actual, quarter_actual, count(*) AS policy_count,
           count(DISTINCT customer_id) AS customers, sum(premium) AS total_premium
    FROM (SELECT *, year(start_date)::INT AS year_actual, quarter(start_date)::INT AS quarter_actual
          FROM $latest_policies LEFT JOIN $latest_products USING (product_id))
    WHERE year_actual BETWEEN 2020 AND 2030
    GROUP BY ROLLUP (product_type, year_actual, quarter_actual)
    HAVING count(*) > 0
)
SELECT t.*, earlier.total_premium AS prior_year_premium
FROM totals t
LEFT JOIN totals earlier
       ON earlier.grain = t.grain AND earlier.year_actual = t.year_actual - 1
      AND earlier.product_type IS NOT DISTINCT FROM t.product_type
      AND earlier.quarter_actual IS NOT DISTINCT FROM t.quarter_actual

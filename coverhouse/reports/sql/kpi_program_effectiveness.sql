SELECT program_id, coalesce(n, 0) AS activities, coalesce(sold, 0) AS sales_count,
       coalesce(premium, 0) AS revenue,
       100 * sales_count / nullif(activities, 0) AS conversion_rate,
       budget::DOUBLE / nullif(sales_count, 0) AS budget_per_sale,
       revenue::DOUBLE / nullif(target_amount, 0) AS target_attainment,
       (revenue - budget)::DOUBLE / nullif(budget, 0) AS roi
FROM $latest_programs
LEFT JOIN (SELECT program_id, count(*) AS n, count(*) FILTER (resulted_in_sale) AS sold
           FROM $distinct_activities GROUP BY ALL) USING (program_id)
LEFT JOIN (SELECT program_id, sum(premium) AS premium FROM $credited_policies GROUP BY ALL)
     USING (program_id)

SELECT investment_type, count(*) AS periods, avg(return_percentage) AS avg_return,
       stddev_samp(return_percentage) AS stddev_return, min(return_percentage) AS min_return,
       max(return_percentage) AS max_return
FROM $reported_returns JOIN investments USING (investment_id)
GROUP BY investment_type

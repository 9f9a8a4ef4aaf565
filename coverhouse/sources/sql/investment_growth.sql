SELECT investment_id, count(*) AS periods, max(return_date) AS last_return_date,
       product(1 + return_percentage::DOUBLE / 100) AS growth
FROM $reported_returns
GROUP BY investment_id

-- Values every investment afresh at the end of every month.
WITH months AS (
    SELECT m::DATE AS month_start, least(last_day(m), DATE '2025-07-09') AS month_end
    FROM generate_series(DATE '2020-01-01', DATE '2025-07-09', INTERVAL 1 MONTH) series(m)
), holdings AS (
    SELECT investment_type, month_start, month_end,
           least(investment_date, (SELECT min(return_date) FROM $reported_returns r
                                   WHERE r.investment_id = i.investment_id)) AS held_from,
           coalesce(units_purchased::DOUBLE * initial_nav, 0) AS cost,
           (SELECT product(1 + return_percentage::DOUBLE / 100) FROM $reported_returns r
            WHERE r.investment_id = i.investment_id AND return_date < month_start) AS opening,
           (SELECT product(1 + return_percentage::DOUBLE / 100) FROM $reported_returns r
            WHERE r.investment_id = i.investment_id
              AND return_date BETWEEN month_start AND month_end) AS growth
    FROM (SELECT *, unnest((SELECT list(months) FROM months), recursive := true) FROM investments) i
)
SELECT investment_type, month_start,
       sum(IF(held_from >= month_start, cost, 0)) AS purchased,
       sum(cost * coalesce(opening, 1) * (coalesce(growth, 1) - 1)) AS gained,
       sum(cost * coalesce(opening, 1) * coalesce(growth, 1)) AS closing_value
FROM holdings
WHERE held_from <= month_end
GROUP BY ALL

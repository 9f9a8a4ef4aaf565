WITH series AS (
    SELECT *, return_percentage::DOUBLE / 100 AS rate, (row_number() OVER w)::INT AS period_number,
           coalesce(product(1 + rate) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1)
               AS growth
    FROM $reported_returns JOIN investments USING (investment_id)
    WINDOW w AS (PARTITION BY investment_id ORDER BY return_date, return_id)
)
SELECT return_id, investment_id, return_date, period_number, initial_nav * growth AS previous_nav,
       previous_nav * (1 + rate) AS current_nav,
       previous_nav * rate * units_purchased AS return_amount,
       100 * (growth * (1 + rate) - 1) AS cumulative_return
FROM series

SELECT investment_id, coalesce(g.periods, 0) AS periods,
       units_purchased::DOUBLE * initial_nav * (growth - 1) AS total_return,
       100 * total_return / nullif(amount, 0) AS roi_pct
FROM investments LEFT JOIN $investment_growth g USING (investment_id)

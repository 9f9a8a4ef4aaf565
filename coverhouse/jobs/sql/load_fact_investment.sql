-- Without the surrogate keys of versioned dimensions, whose values are free.
SELECT investment_id, policy_id, customer_id, investment_date,
       strftime(investment_date, '%Y%m%d')::INT AS time_key_investment, investment_type, risk_level,
       fund_manager, initial_nav, units_purchased, amount, 100 * (growth - 1) AS return_percentage,
       (DATE '2025-07-09' - investment_date)::INT AS days_since_investment,
       IF(days_since_investment >= 365, 'Jatuh Tempo', 'Aktif') AS investment_status,
       'INVEST_FACT_20250709_020000' AS batch_id
FROM investments
JOIN $latest_policies USING (policy_id)
LEFT JOIN $investment_growth USING (investment_id)
WHERE customer_id IN (SELECT customer_id FROM policyholders)
  AND year(investment_date) BETWEEN 2020 AND 2030

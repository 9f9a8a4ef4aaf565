WITH tested AS (
    SELECT investment_id, policy_id, investment_date < start_date AS before_policy_start,
           investment_date > DATE '2025-07-09' AS future_date,
           amount < floor(0.5 * premium) OR amount > 0.9 * premium AS premium_share,
           i.risk_level != CASE investment_type WHEN 'Money Market Fund' THEN 'Low'
               WHEN 'Fixed Income Fund' THEN 'Low-Medium' WHEN 'Balanced Fund' THEN 'Medium'
               WHEN 'Equity Fund' THEN 'High' WHEN 'Sharia Fund' THEN 'Medium' END AS risk_level
    FROM investments i LEFT JOIN $latest_policies USING (policy_id)
)
SELECT investment_id, rule_name, policy_id
FROM (UNPIVOT tested ON * EXCLUDE (investment_id, policy_id) INTO NAME rule_name VALUE broken)
WHERE broken

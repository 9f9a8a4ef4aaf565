SELECT referral_code IS NOT NULL AS referred, count(*) AS customers,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM $latest_policies)) AS with_policy,
       100 * with_policy / customers AS conversion_rate
FROM $latest_customers
GROUP BY referred

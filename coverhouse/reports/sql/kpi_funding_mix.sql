SELECT product_type, count(*) AS investment_count, sum(amount) AS total_amount,
       100 * sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0) AS share_pct
FROM investments JOIN $latest_policies USING (policy_id) JOIN $latest_products USING (product_id)
GROUP BY product_type

SELECT product_type, count(DISTINCT p.policy_id) AS policy_count,
       count(DISTINCT c.policy_id) AS policies_with_claim, count(claim_id) AS claim_count,
       claim_count / policy_count AS claims_per_policy
FROM $latest_policies p
LEFT JOIN $latest_products USING (product_id)
LEFT JOIN $latest_claims c ON c.policy_id = p.policy_id
GROUP BY product_type

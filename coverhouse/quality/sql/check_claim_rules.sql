WITH tested AS (
    SELECT claim_id, policy_id, c.status, claim_amount > sum_assured AS over_sum_assured,
           approved_amount IS NOT NULL AND c.status NOT IN ('Approved', 'Paid')
               AS amount_without_approval,
           rejection_reason IS NOT NULL AND c.status != 'Rejected' AS reason_without_rejection,
           decision_date - claim_date NOT BETWEEN 1 AND 30 AS decision_time
    FROM $latest_claims c LEFT JOIN $latest_policies USING (policy_id)
)
SELECT claim_id, rule_name, policy_id, status
FROM (UNPIVOT tested ON * EXCLUDE (claim_id, policy_id, status) INTO NAME rule_name VALUE broken)
WHERE broken

WITH judged AS (
    SELECT claim_id, c.policy_id, claim_date,
           CASE WHEN p.policy_id IS NULL THEN 'no_policy'
                WHEN p.status IS NULL OR p.status NOT IN ('Active', 'Matured') THEN 'not_eligible'
                WHEN claim_date IS NULL OR start_date IS NULL THEN 'no_date'
                WHEN claim_date < start_date THEN 'before_start'
                WHEN claim_date > end_date OR claim_date > DATE '2025-07-09' THEN 'after_end'
                ELSE 'covered' END AS outcome
    FROM $latest_claims c LEFT JOIN $latest_policies p ON p.policy_id = c.policy_id
)
SELECT claim_id, policy_id, claim_date, outcome = 'covered' AS covered, outcome FROM judged

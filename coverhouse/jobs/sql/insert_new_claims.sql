SELECT claim_id, policy_id, claim_date, claim_type, claim_amount, status, extract_date,
       CASE WHEN extract_date <= DATE '2025-01-01' THEN 1
            WHEN extract_date <= DATE '2025-04-01' THEN 2 ELSE 3 END AS batch_number
FROM claims
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY extract_date) = 1

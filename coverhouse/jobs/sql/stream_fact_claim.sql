SELECT claim_id, policy_id, claim_date, claim_type, claim_amount, approved_amount, status,
       (decision_date - claim_date)::INT AS processing_days,
       coalesce(status = 'Rejected', false) AS rejection_flag,
       coalesce(status = 'Paid', false) AS paid_flag, extract_date
FROM $latest_claims

-- Without the surrogate keys of versioned dimensions, whose values are free.
SELECT claim_id, policy_id, customer_id, claim_date,
       IF(year(c.decision_date) BETWEEN 2020 AND 2030, c.decision_date, NULL) AS decision_date,
       strftime(claim_date, '%Y%m%d')::INT AS time_key_submitted,
       IF(year(c.decision_date) BETWEEN 2020 AND 2030, strftime(c.decision_date, '%Y%m%d')::INT,
          NULL) AS time_key_decision,
       claim_type, claim_amount, approved_amount, c.status,
       (c.decision_date - claim_date)::INT AS processing_days,
       coalesce(c.status = 'Rejected', false) AS rejection_flag,
       coalesce(c.status = 'Paid', false) AS paid_flag, 'CLAIM_FACT_20250709_020000' AS batch_id
FROM $latest_claims c JOIN $latest_policies p USING (policy_id)
WHERE customer_id IN (SELECT customer_id FROM policyholders)
  AND year(claim_date) BETWEEN 2020 AND 2030

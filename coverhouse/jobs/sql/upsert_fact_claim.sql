SELECT claim_id, f.policy_id, f.claim_date, strftime(f.claim_date, '%Y%m')::INT AS event_month,
       f.status, f.claim_amount, f.approved_amount,
       CASE WHEN extract_date <= DATE '2025-01-01' THEN 1
            WHEN extract_date <= DATE '2025-04-01' THEN 2 ELSE 3 END AS last_batch
FROM $load_fact_claim f JOIN $latest_claims USING (claim_id)

SELECT claim_id, claim_type, coalesce(d.product_type, 'Asuransi Jiwa') AS product_type,
       d.product_type IS NULL AS used_default,
       CASE d.product_type
           WHEN 'Asuransi Kesehatan' THEN claim_type IN
               ('Medical Reimbursement', 'Surgery', 'Hospital Cash', 'Outpatient Treatment')
           WHEN 'Asuransi Pendidikan' THEN claim_type IN
               ('Education Fund', 'Scholarship', 'Education Protection')
           WHEN 'Asuransi Properti' THEN claim_type IN
               ('Fire Damage', 'Natural Disaster', 'Theft', 'Property Damage')
           WHEN 'Asuransi Kendaraan' THEN claim_type IN
               ('Accident', 'Theft', 'Third Party Liability', 'Total Loss')
           ELSE claim_type IN
               ('Death Benefit', 'Terminal Illness', 'Critical Illness', 'Disability')
       END AS fits
FROM $latest_claims
JOIN $latest_policies USING (policy_id)
LEFT JOIN $latest_products d USING (product_id)

-- Every row that each of three runs receives. The third brings the newer policies paid in cash.
SELECT *, IF(extract_date <= DATE '2025-04-01', 1, 2) AS run_number
FROM $delivered_ids WHERE source_name != 'policies'
UNION ALL
SELECT 'policies', policy_id, extract_date,
       CASE WHEN extract_date <= DATE '2025-04-01' THEN 1
            WHEN payment_method = 'Cash' THEN 3 ELSE 2 END
FROM policies
UNION ALL
SELECT 'investments', investment_id, NULL, unnest([1, 2, 3]) FROM investments

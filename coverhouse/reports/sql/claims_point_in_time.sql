-- Each step prefers the nearest row on or before the day, and else the nearest one after it.
WITH with_policy AS (
    SELECT claim_id, c.policy_id, claim_date, customer_id, product_id, end_date AS policy_end_date
    FROM $latest_claims c
    LEFT JOIN policies s ON s.policy_id = IF(claim_date IS NULL, NULL, c.policy_id)
    QUALIFY row_number() OVER (PARTITION BY claim_id
        ORDER BY s.extract_date > claim_date, abs(s.extract_date - claim_date)) = 1
), with_customer AS (
    SELECT c.*, address
    FROM with_policy c LEFT JOIN policyholders s USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY claim_id
        ORDER BY s.extract_date > claim_date, abs(s.extract_date - claim_date)) = 1
)
SELECT c.*, base_premium
FROM with_customer c LEFT JOIN products s USING (product_id)
QUALIFY row_number() OVER (PARTITION BY claim_id
    ORDER BY s.extract_date > claim_date, abs(s.extract_date - claim_date)) = 1

SELECT * FROM claims
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY extract_date DESC) = 1

SELECT * FROM policies
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY extract_date DESC) = 1

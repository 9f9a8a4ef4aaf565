SELECT * FROM policyholders
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC) = 1

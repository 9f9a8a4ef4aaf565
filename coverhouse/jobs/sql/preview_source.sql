SELECT (row_number() OVER (ORDER BY investment_id))::INT AS row_position, investment_id, policy_id,
       investment_type, investment_date, amount, count(*) OVER () AS total_rows
FROM investments
QUALIFY row_position <= 5

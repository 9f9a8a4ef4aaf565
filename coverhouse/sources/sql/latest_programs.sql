SELECT * FROM marketing_programs
QUALIFY row_number() OVER (PARTITION BY program_id ORDER BY extract_date DESC) = 1

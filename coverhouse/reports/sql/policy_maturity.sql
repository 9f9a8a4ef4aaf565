SELECT policy_id,
       IF(end_date >= start_date, round((end_date - start_date) / 365), NULL)::INT AS term_years,
       start_date + 365 * term_years AS maturity_date,
       CASE WHEN maturity_date < DATE '2025-07-09' THEN 'Matured' ELSE status END AS due_status,
       due_status IS DISTINCT FROM status AS needs_update
FROM $latest_policies

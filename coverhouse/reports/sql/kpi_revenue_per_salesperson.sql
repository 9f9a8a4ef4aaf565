SELECT employee_id, count(*) AS policies_credited, sum(premium) AS revenue
FROM $credited_policies
GROUP BY employee_id

-- Without the surrogate keys of versioned dimensions, whose values are free.
SELECT service_id, customer_id, employee_id,
       IF(s.policy_id IN (SELECT policy_id FROM policies), s.policy_id, NULL) AS policy_id,
       interaction_date::DATE AS interaction_day,
       IF(year(resolution_time) BETWEEN 2020 AND 2030, resolution_time::DATE, NULL)
           AS resolution_day,
       strftime(interaction_day, '%Y%m%d')::INT AS time_key_interaction,
       strftime(resolution_day, '%Y%m%d')::INT AS time_key_resolution,
       interaction_type, channel, nullif(s.complaint_category, '') AS complaint_category,
       duration_minutes, status, satisfaction_rating,
       coalesce(s.follow_up_required, false) AS follow_up_required,
       (24 * (resolution_time::DATE - interaction_day))::INT AS resolution_time_hours,
       'CS_FACT_20250709_020000' AS batch_id
FROM $distinct_interactions s
WHERE customer_id IN (SELECT customer_id FROM policyholders)
  AND employee_id IN (SELECT employee_id FROM employees)
  AND year(interaction_date) BETWEEN 2020 AND 2030

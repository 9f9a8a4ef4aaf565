WITH eligible AS (
    SELECT employee_id FROM $latest_employees
    QUALIFY department = 'Customer Service'
         OR count(*) FILTER (department = 'Customer Service') OVER () = 0
), tested AS (
    SELECT service_id, employee_id, status,
           complaint_category != '' AND interaction_type != 'Keluhan' AS category_without_complaint,
           (resolution_time IS NOT NULL OR satisfaction_rating IS NOT NULL) AND status != 'Closed'
               AS outcome_without_closure,
           satisfaction_rating NOT BETWEEN 1 AND 5 AS rating_range,
           resolution_time NOT BETWEEN interaction_date + INTERVAL 1 HOUR
                                   AND interaction_date + INTERVAL 120 HOUR AS resolution_hours,
           employee_id IS NOT NULL AND employee_id NOT IN (FROM eligible) AS ineligible_staff
    FROM $distinct_interactions
)
SELECT service_id, rule_name, employee_id, status
FROM (UNPIVOT tested ON * EXCLUDE (service_id, employee_id, status)
      INTO NAME rule_name VALUE broken)
WHERE broken

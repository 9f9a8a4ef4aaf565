WITH eligible AS (
    SELECT employee_id FROM $latest_employees
    QUALIFY department = 'Sales' OR count(*) FILTER (department = 'Sales') OVER () = 0
), tested AS (
    SELECT activity_id, employee_id, status,
           resulted_in_sale AND status != 'Completed' AS sale_not_completed,
           activity_date > DATE '2025-07-09' AND status NOT IN ('Scheduled', 'Postponed')
               AS future_not_planned,
           follow_up_date - activity_date NOT BETWEEN 0 AND 30 AS follow_up_time,
           employee_id IS NOT NULL AND employee_id NOT IN (FROM eligible) AS ineligible_staff
    FROM $distinct_activities
)
SELECT activity_id, rule_name, employee_id, status
FROM (UNPIVOT tested ON * EXCLUDE (activity_id, employee_id, status)
      INTO NAME rule_name VALUE broken)
WHERE broken

WITH days AS (
    SELECT program_id, (budget * 100)::HUGEINT AS cents, end_date - start_date AS duration,
           unnest(range(start_date, end_date, INTERVAL 1 DAY)) AS day
    FROM $latest_programs
    WHERE end_date > start_date
)
SELECT program_id, date_trunc('month', day)::DATE AS month_start, count(*)::INT AS running_days,
       (cents * 30 // (100 * duration))::DECIMAL(38, 2) AS monthly_base,
       (cents * count(*) // (100 * duration))::DECIMAL(38, 2) AS month_budget
FROM days
GROUP BY program_id, month_start, cents, duration

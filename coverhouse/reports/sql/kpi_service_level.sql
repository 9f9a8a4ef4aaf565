WITH known AS (
    SELECT interaction_date, interaction_type, interaction_date + INTERVAL 120 HOUR AS deadline,
           IF(resolution_time < TIMESTAMP '2025-07-10', resolution_time, NULL) AS resolved
    FROM $distinct_interactions
    WHERE interaction_date < TIMESTAMP '2025-07-10'
)
SELECT date_trunc('month', interaction_date)::DATE AS month_start, interaction_type,
       count(*) AS interactions,
       count(*) FILTER (resolved BETWEEN interaction_date AND deadline) AS in_time,
       count(*) FILTER (resolved > deadline) AS late,
       count(*) FILTER (resolved IS NULL AND deadline < TIMESTAMP '2025-07-09') AS overdue,
       count(*) FILTER (resolved < interaction_date) AS impossible,
       100 * in_time / nullif(in_time + late + overdue, 0) AS service_level
FROM known
GROUP BY month_start, interaction_type

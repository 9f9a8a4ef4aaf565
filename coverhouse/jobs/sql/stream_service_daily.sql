SELECT interaction_date::DATE AS interaction_day, channel, count(*) AS interactions,
       count(*) FILTER (interaction_type = 'Keluhan') AS complaints,
       count(*) FILTER (status = 'Closed') AS closed, avg(satisfaction_rating) AS avg_satisfaction
FROM $distinct_interactions
WHERE interaction_date IS NOT NULL
GROUP BY ALL

SELECT channel, count(*) AS interactions,
       100 * count(*) FILTER (status = 'Closed') / count(*) AS closure_rate,
       avg(epoch_us(resolution_time) - epoch_us(interaction_date)) / 3600e6 AS avg_resolution_hours,
       avg(satisfaction_rating) AS avg_satisfaction
FROM $distinct_interactions
GROUP BY channel

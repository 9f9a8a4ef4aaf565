SELECT year(interaction_day)::INT AS year_actual, monthname(interaction_day) AS month_name,
       interaction_type, channel, complaint_category, count(*) AS total_interactions,
       avg(duration_minutes) AS avg_duration, avg(satisfaction_rating) AS avg_satisfaction,
       count(*) FILTER (follow_up_required) AS follow_ups_required,
       avg(resolution_time_hours) AS avg_resolution_time
FROM $load_fact_customer_service
WHERE interaction_day >= DATE '2024-07-09'
GROUP BY ALL

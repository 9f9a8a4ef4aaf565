WITH gaps AS (
    SELECT *, interaction_date > lag(interaction_date) OVER w + INTERVAL 72 HOUR AS starts
    FROM $distinct_interactions
    WHERE customer_id IS NOT NULL AND interaction_date IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY interaction_date)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id ORDER BY interaction_date)
                  AS episode
    FROM gaps
)
SELECT customer_id, min(interaction_date) AS first_contact, max(interaction_date) AS last_contact,
       count(*) AS contacts, count(*) FILTER (interaction_type = 'Keluhan') AS complaints,
       count(DISTINCT channel) AS channels
FROM numbered
GROUP BY customer_id, episode

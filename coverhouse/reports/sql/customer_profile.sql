WITH records AS (
    SELECT customer_id, policy_id, premium FROM $latest_policies
    UNION ALL BY NAME
    SELECT customer_id, claim_id, approved_amount
    FROM $latest_claims JOIN $latest_policies USING (policy_id)
    UNION ALL BY NAME
    SELECT customer_id, amount FROM investments JOIN $latest_policies USING (policy_id)
    UNION ALL BY NAME
    SELECT customer_id, activity_id FROM $distinct_activities
    UNION ALL BY NAME
    SELECT customer_id, service_id, satisfaction_rating, interaction_date
    FROM $distinct_interactions
)
SELECT customer_id, count(policy_id) AS policy_count, coalesce(sum(premium), 0) AS total_premium,
       count(claim_id) AS claim_count, coalesce(sum(approved_amount), 0) AS total_approved,
       coalesce(sum(amount), 0) AS total_invested, count(activity_id) AS activities,
       count(service_id) AS interactions, avg(satisfaction_rating) AS avg_satisfaction,
       max(interaction_date) AS last_interaction
FROM $latest_customers LEFT JOIN records USING (customer_id)
GROUP BY customer_id

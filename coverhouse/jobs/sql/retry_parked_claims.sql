WITH offers AS (
    SELECT claim_id, day, arg_max_null(policy_id, c.extract_date) AS policy_id
    FROM claims c JOIN (SELECT DISTINCT extract_date AS day FROM policies) ON c.extract_date <= day
    GROUP BY ALL
), outcomes AS (
    SELECT *, min(IF(known_since <= day, day, NULL)) OVER (PARTITION BY claim_id) AS loaded_on
    FROM offers
    LEFT JOIN (SELECT policy_id, min(extract_date) AS known_since FROM policies GROUP BY ALL)
         USING (policy_id)
)
SELECT claim_id, arg_max_null(policy_id, day) AS policy_id, min(day) AS first_attempt,
       count(*)::INT AS attempts, loaded_on
FROM outcomes
WHERE loaded_on IS NULL OR day <= loaded_on
GROUP BY claim_id, loaded_on

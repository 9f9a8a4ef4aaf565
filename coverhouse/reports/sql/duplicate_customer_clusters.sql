WITH RECURSIVE people AS (
    SELECT customer_id, birth_date,
           nullif(trim(regexp_replace(lower(customer_name), '[ \t\r\n]+', ' ', 'g'), ' '), '')
               AS name,
           nullif(trim(regexp_replace(lower(address), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS home
    FROM $latest_customers
), matches AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM people a JOIN people b USING (birth_date)
    WHERE a.name = b.name OR a.home = b.home
), reached(customer_id, member) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, other FROM reached JOIN matches ON one = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id

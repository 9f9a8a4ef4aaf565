WITH stays AS (
    SELECT * FROM (SELECT DISTINCT claim_id, status, extract_date FROM claims)
    QUALIFY [status] IS DISTINCT FROM
            lag([status]) OVER (PARTITION BY claim_id ORDER BY extract_date)
), moves AS (
    SELECT status AS from_status, lead(status) OVER w AS to_status,
           (lead(extract_date) OVER w - extract_date)::INT AS days
    FROM stays
    WINDOW w AS (PARTITION BY claim_id ORDER BY extract_date)
)
SELECT from_status, to_status, count(*) AS transitions, avg(days) AS avg_days, max(days) AS max_days
FROM moves
WHERE days IS NOT NULL
GROUP BY ALL

WITH sightings AS (
    SELECT *, extract_date = min(extract_date) OVER (PARTITION BY source_name, id) AS is_new
    FROM (SELECT DISTINCT * FROM $delivered_ids)
), masters(source_name) AS (
    VALUES ('policyholders'), ('products'), ('employees'), ('marketing_programs'), ('policies')
), expected AS (
    SELECT * FROM masters,
         (SELECT DISTINCT extract_date FROM sightings SEMI JOIN masters USING (source_name))
    UNION ALL
    SELECT source_name,
           unnest(generate_series(first_day, (SELECT max(extract_date) FROM sightings),
                                  INTERVAL 1 DAY))::DATE
    FROM (SELECT source_name, min(extract_date) AS first_day
          FROM sightings ANTI JOIN masters USING (source_name) GROUP BY ALL)
), counted AS (
    SELECT source_name, extract_date, count(id) AS records, count(*) FILTER (is_new) AS new_ids
    FROM expected LEFT JOIN sightings USING (source_name, extract_date)
    GROUP BY ALL
)
SELECT *,
       median(records::DOUBLE) OVER (PARTITION BY source_name ORDER BY extract_date
                                     ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline,
       CASE WHEN baseline IS NULL OR baseline = 0 THEN 'unknown'
            WHEN records = 0 THEN 'missing'
            WHEN records < baseline / 2 THEN 'low'
            WHEN records > baseline * 2 THEN 'high' ELSE 'normal' END AS status
FROM counted

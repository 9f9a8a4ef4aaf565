WITH tests AS (
    SELECT fact_name, unnest(lookups) AS lookup, unnest(hits) AS hit,
           len(list_filter(hits, lambda found: found)) = len(hits) AS kept
    FROM $fact_lookups
)
SELECT fact_name, lookup, count(*) AS rows_in, count(*) FILTER (hit IS NOT TRUE) AS misses,
       count(*) FILTER (NOT kept) AS rows_rejected, count(*) FILTER (kept) AS rows_kept
FROM tests
GROUP BY ALL

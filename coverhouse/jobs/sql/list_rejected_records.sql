SELECT 'fact_' || fact_name AS table_name, id AS record_id,
       list_filter(lookups, lambda name, place: hits[place] IS NOT TRUE)[1] AS reject_reason
FROM $fact_lookups
WHERE reject_reason IS NOT NULL

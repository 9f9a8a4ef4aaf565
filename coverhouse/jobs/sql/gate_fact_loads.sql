SELECT DISTINCT 'fact_' || fact_name AS table_name, rows_in, rows_rejected,
       100 * rows_rejected <= 10 * rows_in AS published,
       IF(published, rows_kept, 0) AS rows_stored
FROM $load_audit

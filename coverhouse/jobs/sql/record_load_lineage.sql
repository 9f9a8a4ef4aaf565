-- Without the fingerprint, whose values are free.
WITH deliveries AS (
    SELECT run_number, source_name, extract_date, table_name,
           count(*) AS rows_received, count(DISTINCT id) AS records
    FROM $rows_by_run JOIN $tables_fed USING (source_name)
    GROUP BY ALL
), resting AS (
    SELECT run_number, source_name, extract_date, table_name, reject_reason IS NULL AS is_used
    FROM $trace_warehouse_rows
    UNION ALL
    SELECT IF(extract_date <= DATE '2025-04-01', 1, 2), 'investment_returns', extract_date,
           'fact_investment', true
    FROM $reported_returns
    WHERE investment_id IN (SELECT investment_id FROM $load_fact_investment)
)
SELECT d.*, count(*) FILTER (is_used) AS records_used,
       count(*) FILTER (NOT is_used) AS records_rejected
FROM deliveries d
LEFT JOIN resting r ON r.run_number = d.run_number AND r.source_name = d.source_name
                   AND r.table_name = d.table_name
                   AND r.extract_date IS NOT DISTINCT FROM d.extract_date
GROUP BY ALL

WITH days AS (
    SELECT d::DATE AS report_date
    FROM generate_series(DATE '2024-07-09', DATE '2025-07-09', INTERVAL 1 DAY) series(d)
), known AS (
    SELECT *,
           claim_id IS NOT NULL AND (decision_date IS NULL OR decision_date > report_date) AS open
    FROM days
    LEFT JOIN (FROM $latest_claims WHERE decision_date IS NULL OR decision_date >= claim_date)
           ON claim_date <= report_date
)
SELECT report_date, count(*) FILTER (claim_date = report_date) AS submitted,
       count(*) FILTER (decision_date = report_date) AS decided,
       count(*) FILTER (open) AS open_claims,
       coalesce(sum(claim_amount) FILTER (open), 0) AS open_amount,
       count(*) FILTER (open AND report_date - claim_date > 30) AS overdue_claims
FROM known
GROUP BY report_date

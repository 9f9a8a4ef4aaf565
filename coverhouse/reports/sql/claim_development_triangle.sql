WITH losses AS (
    SELECT date_trunc('quarter', claim_date)::DATE AS origin_quarter,
           date_diff('quarter', claim_date, decision_date) AS lag_quarters, approved_amount
    FROM $latest_claims
    WHERE status IN ('Approved', 'Paid') AND approved_amount IS NOT NULL
      AND claim_date >= DATE '2020-01-01' AND decision_date BETWEEN claim_date AND DATE '2025-07-09'
), cells AS (
    SELECT origin_quarter,
           unnest(generate_series(0, date_diff('quarter', origin_quarter, DATE '2025-07-09')))::INT
               AS lag_quarters
    FROM (SELECT DISTINCT origin_quarter FROM losses)
)
SELECT origin_quarter, cells.lag_quarters, count(approved_amount) AS claim_count,
       coalesce(sum(approved_amount), 0) AS approved,
       sum(approved) OVER (PARTITION BY origin_quarter ORDER BY cells.lag_quarters)
           AS cumulative_approved
FROM cells LEFT JOIN losses USING (origin_quarter, lag_quarters)
GROUP BY origin_quarter, cells.lag_quarters

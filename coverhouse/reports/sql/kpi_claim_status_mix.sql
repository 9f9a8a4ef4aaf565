SELECT status, count(*) AS claim_count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM $latest_claims
GROUP BY status

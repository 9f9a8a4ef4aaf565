SELECT nullif(s.complaint_category, '') AS complaint_category, count(*) AS complaints,
       100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM $distinct_interactions s
WHERE interaction_type = 'Keluhan'
GROUP BY 1

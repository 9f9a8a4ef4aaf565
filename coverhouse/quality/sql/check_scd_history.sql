SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (valid_to < next_from) AS gap_count,
       count(*) FILTER (coalesce(valid_to, DATE 'infinity') > next_from) AS overlap_count,
       count(*) FILTER (valid_to < valid_from) AS inverted_count,
       count(*) FILTER (is_current != (valid_to IS NULL)) AS flag_errors,
       current_rows <= 1 AND gap_count + overlap_count + inverted_count + flag_errors = 0
           AS is_clean
FROM (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_key)
                    AS next_from
      FROM legacy_customer_dim WHERE customer_id IS NOT NULL)
GROUP BY customer_id

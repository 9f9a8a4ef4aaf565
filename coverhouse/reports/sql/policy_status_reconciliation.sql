SELECT status AS booked_status,
       CASE WHEN start_date > DATE '2025-07-09' THEN 'Future'
            WHEN DATE '2025-07-09' BETWEEN start_date AND end_date THEN 'Active'
            WHEN end_date < DATE '2025-07-09' THEN 'Expired' ELSE 'Unknown' END AS dated_status,
       count(*) AS policy_count, sum(sum_assured) AS total_sum_assured
FROM $latest_policies
GROUP BY ALL

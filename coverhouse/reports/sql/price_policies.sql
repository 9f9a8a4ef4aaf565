WITH terms AS (
    SELECT policy_id, premium,
           IF(end_date >= start_date, round((end_date - start_date) / 365), NULL)::INT
               AS term_years,
           coalesce(d.base_premium, 1000000)::DECIMAL(12, 2) AS base,
           base::DECIMAL(24, 2) * (10 + term_years) * 0.1 AS price
    FROM $latest_policies LEFT JOIN $latest_products d USING (product_id)
)
SELECT policy_id, term_years, base AS base_premium, trunc(price)::DECIMAL(38, 2) AS list_premium,
       trunc(price * 100)::DECIMAL(38, 2) AS min_sum_assured,
       trunc(price * 500)::DECIMAL(38, 2) AS max_sum_assured,
       (premium - list_premium)::DECIMAL(38, 2) AS premium_gap
FROM terms

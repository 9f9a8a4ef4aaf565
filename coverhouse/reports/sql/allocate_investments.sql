-- Units are rounded in whole-number arithmetic, because a decimal quotient would be a double.
WITH allocated AS (
    SELECT *, trunc(premium * 0.7)::HUGEINT AS share, nullif(initial_nav * 100, 0)::HUGEINT AS cents
    FROM investments LEFT JOIN $latest_policies USING (policy_id)
)
SELECT investment_id, premium, share::DECIMAL(15, 2) AS allocated_amount,
       ((sign(share * cents) * ((2000000 * abs(share) + abs(cents)) // (2 * abs(cents))))
           ::DECIMAL(24, 0) * 0.0001)::DECIMAL(20, 4) AS allocated_units,
       (amount - allocated_amount)::DECIMAL(38, 2) AS amount_gap
FROM allocated

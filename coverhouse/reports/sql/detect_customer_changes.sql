WITH extracts AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY extract_date DESC) AS age FROM policyholders
), compared AS (
    SELECT customer_id, o.age IS NULL AS is_new, n.age IS NULL AS is_missing,
           concat_ws(',',
               IF(o.customer_name IS DISTINCT FROM n.customer_name, 'customer_name', NULL),
               IF(o.birth_date IS DISTINCT FROM n.birth_date, 'birth_date', NULL),
               IF(o.address IS DISTINCT FROM n.address, 'address', NULL),
               IF(coalesce(o.referral_code, '') != coalesce(n.referral_code, ''), 'referral_code',
                  NULL),
               IF(o.signup_date IS DISTINCT FROM n.signup_date, 'signup_date', NULL)) AS differing
    FROM (FROM extracts WHERE age = 2) o
    FULL JOIN (FROM extracts WHERE age = 1) n USING (customer_id)
)
SELECT customer_id,
       CASE WHEN is_new THEN 'new' WHEN is_missing THEN 'missing'
            WHEN differing != '' THEN 'changed' ELSE 'unchanged' END AS change_type,
       IF(change_type = 'changed', differing, NULL) AS changed_columns
FROM compared

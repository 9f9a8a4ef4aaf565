SELECT * REPLACE (nullif(customer_name, '') AS customer_name, nullif(address, '') AS address,
                  nullif(referral_code, '') AS referral_code)
FROM policyholders

-- Without customer_key, whose values are free.
SELECT * EXCLUDE (age, tenure_days, batch_id) FROM $load_dim_customer

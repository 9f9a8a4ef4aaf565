-- The order of arrival leaves no trace.
SELECT * FROM $load_dim_policy

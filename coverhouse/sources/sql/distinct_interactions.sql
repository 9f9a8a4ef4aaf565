SELECT DISTINCT * FROM service_interactions

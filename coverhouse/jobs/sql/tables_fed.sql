SELECT * FROM (VALUES
    ('policyholders', 'dim_customer'),
    ('products', 'dim_product'),
    ('employees', 'dim_employee'),
    ('marketing_programs', 'dim_marketing_program'),
    ('policies', 'dim_policy'),
    ('policies', 'fact_registration'),
    ('claims', 'fact_claim'),
    ('sales_activities', 'fact_sales_activity'),
    ('service_interactions', 'fact_customer_service'),
    ('investments', 'fact_investment'),
    ('investment_returns', 'fact_investment')
) AS feeds(source_name, table_name)

WITH cells AS (
    SELECT 'policyholders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM policyholders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'employees', * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'marketing_programs', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM marketing_programs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'policies', * FROM (SELECT COLUMNS(*)::VARCHAR FROM policies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'claims', * FROM (SELECT COLUMNS(*)::VARCHAR FROM claims)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'sales_activities', * FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_activities)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'service_interactions', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM service_interactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'investments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM investments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'investment_returns', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM investment_returns)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       100 * count(value) / count(*) AS completeness
FROM cells
GROUP BY ALL

source_cells AS (
    SELECT 'src_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'src_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'src_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'src_stores', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_stores) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
source_columns AS (
    SELECT table_name, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                ELSE lower(data_type) END AS data_type
    FROM information_schema.columns
    WHERE table_name IN ('src_orders', 'src_customers', 'src_products', 'src_stores')
)

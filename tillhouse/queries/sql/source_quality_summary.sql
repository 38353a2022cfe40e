WITH $source_cells,
different(table_name, different_rows) AS (
    SELECT 'src_orders', count(*) FROM (SELECT DISTINCT * FROM src_orders)
    UNION ALL SELECT 'src_customers', count(*) FROM (SELECT DISTINCT * FROM src_customers)
    UNION ALL SELECT 'src_products', count(*) FROM (SELECT DISTINCT * FROM src_products)
    UNION ALL SELECT 'src_stores', count(*) FROM (SELECT DISTINCT * FROM src_stores)
)
SELECT table_name, column_name, data_type, count(cells.column_name) AS total_rows,
       (count(*) OVER (PARTITION BY table_name))::INTEGER AS total_columns,
       total_rows - different_rows AS duplicate_rows,
       total_rows - count(cell) AS null_count,
       (CASE data_type WHEN 'string' THEN coalesce(sum(strlen(cell)), 0) WHEN 'int' THEN 4 * count(cell)
             ELSE 8 * count(cell) END)::BIGINT AS size_bytes
FROM source_columns JOIN different USING (table_name) LEFT JOIN source_cells AS cells USING (table_name, column_name)
GROUP BY table_name, column_name, data_type, different_rows

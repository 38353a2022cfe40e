WITH $source_cells,
limits(column_name, longest) AS (
    VALUES ('customer_name', 150), ('store_name', 150), ('email', 255), ('product_name', 200), ('order_status', 50),
           ('city', 100), ('country', 100), ('category', 100), ('region', 100)
),
constraints AS (
    SELECT table_name, column_name, 'not_null' AS constraint_type, NULL AS longest FROM source_columns
    WHERE column_name NOT IN ('city', 'country', 'category', 'region')
    UNION ALL SELECT table_name, column_name, 'max_length', longest FROM source_columns JOIN limits USING (column_name)
    UNION ALL SELECT 'src_orders', unnest(['quantity', 'amount']), 'check', NULL
)
SELECT table_name, column_name, constraint_type,
       count(cells.column_name) FILTER (
           CASE WHEN constraint_type = 'not_null' THEN cell IS NULL
                WHEN constraint_type = 'max_length' THEN length(cell) > longest
                WHEN column_name = 'quantity' THEN try_cast(cell AS DOUBLE) <= 0
                ELSE try_cast(cell AS DOUBLE) < 0 END) AS violations,
       count(cells.column_name) AS total_rows
FROM constraints LEFT JOIN source_cells AS cells USING (table_name, column_name)
GROUP BY 1, 2, 3

WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_lines) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
described AS (
    SELECT column_name, ordinal_position::INTEGER AS column_no, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name = 'pos_lines'
)
SELECT column_name, column_no, if(is_text, 'string', 'timestamp_ntz') AS data_type,
       count(cells.column_name) AS total_rows,
       (count(*) OVER ())::INTEGER AS total_columns, total_rows - count(cell) AS null_count,
       if(is_text, coalesce(sum(strlen(cell)), 0), 8 * count(cell))::BIGINT AS size_bytes
FROM described LEFT JOIN cells USING (column_name)
GROUP BY column_name, column_no, is_text

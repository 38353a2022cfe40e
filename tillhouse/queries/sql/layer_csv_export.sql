WITH $source_cells
SELECT table_name, column_name, count(cells.column_name) AS row_count,
       row_count - count(nullif(cell, '')) AS null_count,
       count(DISTINCT if(data_type = 'timestamp_ntz', cell[:19], nullif(cell, ''))) AS distinct_count,
       if(data_type = 'string', coalesce(sum(length(cell)), 0)::BIGINT, NULL) AS text_length
FROM source_columns LEFT JOIN source_cells AS cells USING (table_name, column_name)
GROUP BY table_name, column_name, data_type

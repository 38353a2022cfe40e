WITH $csv_files
SELECT object_key, column_no, heading, count(record_no) AS row_count, count(record_no) - count(given) AS missing_count,
       CASE WHEN count(given) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(given, '[+-]?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(given, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type
FROM (SELECT object_key, generate_subscripts(headings, 1)::INTEGER AS column_no, unnest(headings) AS heading
    FROM csv_headers)
LEFT JOIN csv_cells USING (object_key, heading)
GROUP BY ALL

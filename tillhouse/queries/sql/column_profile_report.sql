WITH $feed_cells,
counted AS (
    SELECT column_name, data_type, nullif(count(row_no), 0) AS n, count(row_no) - count(cell) AS null_count,
           count(DISTINCT cell) AS unique_count, arg_min(cell, row_no) AS sample_value
    FROM feed_columns LEFT JOIN feed_cells USING (column_name)
    GROUP BY ALL
),
divided AS (SELECT *, 10000 * null_count // n AS hundredths, 10000 * null_count % n AS rest FROM counted)
SELECT column_name, data_type, null_count,
       ((hundredths + (2 * rest + hundredths % 2 > n)::INTEGER) * 0.01)::DECIMAL(5, 2) AS null_percentage,
       unique_count, sample_value
FROM divided

WITH $feed,
$feed_cells,
findings(metric, column_name, metric_value) AS (
    SELECT 'rows', '*', count(*) FROM feed
    UNION ALL SELECT 'columns', '*', count(*) FROM feed_columns
    UNION ALL SELECT 'nulls', column_name, count(row_no) - count(cell)
              FROM feed_columns LEFT JOIN feed_cells USING (column_name) GROUP BY column_name
    UNION ALL SELECT 'duplicate_rows', '*',
                     count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (row_no, file_date) FROM sales_feed))
              FROM feed
    UNION ALL SELECT 'duplicate_keys', 'order_id', count(*) - count(DISTINCT [order_id]) FROM feed
    UNION ALL SELECT 'invalid_dates', 'order_date', count(*) FROM feed WHERE sold_on IS NULL
    UNION ALL SELECT 'invalid_amounts', 'amount', count(*) FROM feed WHERE number <= 0
    UNION ALL SELECT 'non_numeric', 'amount', count(amount) FROM feed WHERE number IS NULL
)
SELECT *, if(metric = 'columns', NULL, 100.0 * metric_value / nullif((SELECT count(*) FROM feed), 0)) AS percent
FROM findings

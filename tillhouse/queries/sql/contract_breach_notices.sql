WITH $csv_files,
files AS (
    SELECT object_key, parts[3] AS feed, $iso_date(folder) AS business_date, modified_at, headings,
           CASE WHEN headings IS NULL THEN 'unreadable'
                WHEN NOT list_has_all(headings, ['OrderId', 'CustomerId', 'OrderDate', 'Amount'])
                    THEN 'missing_columns' END AS stopped_for
    FROM (SELECT *, string_split(object_key, '/') AS parts, parts[4] AS folder FROM lake_objects)
    LEFT JOIN csv_headers USING (object_key)
    WHERE regexp_full_match(object_key, 'raw/sales/[^/]+/[^/]+/[^/]*\.csv') AND business_date IS NOT NULL
),
sales AS (
    SELECT object_key, record_no, try_cast($integer_numeral(order_text) AS BIGINT) AS order_id,
           $any_date(date_text) AS order_date, try_cast($decimal_numeral(amount_text) AS DECIMAL(14, 2)) AS amount
    FROM csv_sales
),
exceptions AS (
    SELECT object_key, 'malformed' AS breach
    FROM csv_lines JOIN csv_headers USING (object_key) WHERE len(cells) <> len(headings)
    UNION ALL SELECT object_key, 'invalid_order_id' FROM sales WHERE order_id IS NULL
    UNION ALL SELECT object_key, 'duplicate_order_id' FROM sales WHERE order_id IS NOT NULL
        QUALIFY record_no > min(record_no) OVER (PARTITION BY object_key, order_id)
    UNION ALL SELECT object_key, 'invalid_date' FROM sales WHERE order_date IS NULL
    UNION ALL SELECT object_key, 'invalid_amount' FROM sales WHERE amount IS NULL OR amount < 0
),
overdue AS (
    SELECT feed, unnest(generate_series(DATE '2025-12-22', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS business_date
    FROM (SELECT DISTINCT feed FROM files)
    EXCEPT SELECT feed, business_date FROM files WHERE modified_at < business_date + INTERVAL 25 HOUR
),
cases AS (
    SELECT feed, business_date, stopped_for AS breach, 'stop' AS action FROM files WHERE stopped_for IS NOT NULL
    UNION ALL SELECT feed, business_date, breach, 'exception' FROM exceptions JOIN files USING (object_key)
        WHERE stopped_for IS NULL
    UNION ALL SELECT *, 'overdue', 'alert' FROM overdue
)
SELECT *, count(*) AS affected, 'Sales System Team' AS owner, 'Data Engineering and BI Team' AS consumer
FROM cases
GROUP BY feed, business_date, breach, action

WITH $csv_files,
expected AS (
    SELECT object_key, unnest(['OrderId', 'CustomerId', 'OrderDate', 'Amount', 'City']) AS heading FROM csv_headers
),
found AS (SELECT object_key, unnest(headings) AS heading FROM csv_headers)
SELECT object_key, 'wrong_type' AS issue, heading AS column_name, count(*) AS bad_values
FROM csv_cells
WHERE given IS NOT NULL AND CASE
    WHEN heading IN ('OrderId', 'CustomerId')
        THEN contains(given, ' ') OR try_cast($integer_numeral(given) AS BIGINT) IS NULL
    WHEN heading = 'Amount' THEN contains(given, ' ') OR try_cast($decimal_numeral(given) AS DECIMAL(14, 2)) IS NULL
    WHEN heading = 'OrderDate' THEN $iso_date(given) IS NULL END
GROUP BY object_key, heading
UNION ALL SELECT object_key, 'missing', heading, NULL FROM (FROM expected EXCEPT FROM found)
UNION ALL SELECT object_key, 'extra', heading, NULL FROM (FROM found EXCEPT FROM expected)
UNION ALL SELECT object_key, 'unreadable', '*', NULL FROM csv_texts ANTI JOIN csv_headers USING (object_key)

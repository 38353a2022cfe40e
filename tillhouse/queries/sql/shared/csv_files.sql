csv_texts AS MATERIALIZED (
    SELECT object_key, ltrim(try(decode(body)), chr(65279)) || chr(10) AS content
    FROM lake_objects
    WHERE starts_with(object_key, 'raw/sales/') AND ends_with(object_key, '.csv')
),
-- A token is one field with the comma or line end after it. A file is well formed if its tokens leave nothing over.
csv_tokens AS (
    SELECT object_key, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS token_no
    FROM (SELECT *, regexp_extract_all(content, '("([^"]|"")*"|[^",\r\n]*)(,|\r?\n)') AS tokens FROM csv_texts)
    WHERE array_to_string(tokens, '') = content AND NOT contains(content, chr(0))
),
csv_lines AS MATERIALIZED (
    SELECT object_key, row_number() OVER (PARTITION BY object_key ORDER BY line_no) - 1 AS record_no,
           list(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END ORDER BY token_no)
               AS cells
    FROM (SELECT *, regexp_replace(token, '(,|\r?\n)\z', '') AS field,
                 count(*) FILTER (ends_with(token, chr(10))) OVER (
                     PARTITION BY object_key ORDER BY token_no
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
          FROM csv_tokens)
    GROUP BY object_key, line_no
    HAVING count(*) > 1 OR max(field) <> ''
),
csv_headers AS (
    SELECT object_key, cells AS headings FROM csv_lines WHERE record_no = 0 AND list_unique(cells) = len(cells)
),
csv_records AS (
    SELECT * FROM csv_lines JOIN csv_headers USING (object_key) WHERE record_no > 0 AND len(cells) = len(headings)
),
csv_cells AS (
    SELECT *, CASE WHEN cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'null') THEN cell END AS given
    FROM (SELECT object_key, record_no, unnest(headings) AS heading, unnest(cells) AS cell FROM csv_records)
),
csv_sales AS (
    SELECT object_key, record_no, headings,
           cells[list_position(headings, 'OrderId')] AS order_text,
           cells[list_position(headings, 'CustomerId')] AS customer_text,
           cells[list_position(headings, 'OrderDate')] AS date_text,
           cells[list_position(headings, 'Amount')] AS amount_text,
           cells[list_position(headings, 'City')] AS city_text
    FROM csv_records
)

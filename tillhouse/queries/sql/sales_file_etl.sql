WITH $csv_files,
first_records AS (
    SELECT try_cast($integer_numeral(order_text) AS BIGINT) AS order_id,
           try_cast($integer_numeral(customer_text) AS BIGINT) AS customer_id, nullif(date_text, '') AS order_date,
           try_cast($decimal_numeral(amount_text) AS DECIMAL(14, 2)) AS amount, nullif(city_text, '') AS city,
           (amount * 0.18)::DECIMAL(18, 4) AS tax_amount, object_key
    FROM csv_sales
    WHERE list_has_all(headings, ['OrderId', 'CustomerId', 'Amount'])
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY object_key, record_no) = 1
)
SELECT * FROM first_records WHERE amount > 0

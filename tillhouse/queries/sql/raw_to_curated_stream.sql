WITH $csv_files
SELECT object_key, record_no, try_cast($integer_numeral(order_text) AS BIGINT) AS order_id,
       try_cast($integer_numeral(customer_text) AS BIGINT) AS customer_id, $any_date(date_text) AS order_date,
       try_cast($decimal_numeral(amount_text) AS DECIMAL(14, 2)) AS amount
FROM csv_sales
WHERE order_id IS NOT NULL AND order_date IS NOT NULL AND amount >= 0

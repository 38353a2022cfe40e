WITH $feed
SELECT order_id, customer_id, order_date, number AS amount, city, payment_mode, channel, is_refund,
       (number * 0.18)::DECIMAL(18, 4) AS tax_amount
FROM (SELECT DISTINCT * EXCLUDE (row_no, file_date) FROM feed)
WHERE number > 0

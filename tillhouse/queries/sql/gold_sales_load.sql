WITH $feed
SELECT order_id, customer_id, sold_on AS order_date, city, payment_mode, channel, number AS amount,
       (number * 0.18)::DECIMAL(18, 4) AS tax_amount, (number * 0.82)::DECIMAL(18, 4) AS net_amount
FROM (FROM feed QUALIFY row_no = min(row_no) OVER (PARTITION BY order_id))
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND sold_on IS NOT NULL AND number > 0

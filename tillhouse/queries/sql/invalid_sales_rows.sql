WITH $feed
SELECT row_no, 'invalid_amount' AS issue, order_id, order_date, amount FROM feed WHERE number <= 0
UNION ALL
SELECT row_no, 'invalid_date', order_id, order_date, amount FROM feed WHERE sold_on IS NULL

WITH $feed
SELECT row_no, order_id, customer_id, sold_on AS order_date, number AS amount, coalesce(city, 'Unknown') AS city,
       coalesce(payment_mode, 'Unknown') AS payment_mode, coalesce(channel, 'Unknown') AS channel,
       coalesce(is_refund, false) AS is_refund
FROM feed

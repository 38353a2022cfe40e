SELECT order_status, count(*) AS row_count FROM src_orders WHERE order_status IS NOT NULL GROUP BY order_status

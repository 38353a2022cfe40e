SELECT order_id, row_number() OVER (ORDER BY load_no, order_id) AS sales_key, load_no
FROM (SELECT order_id, if(min(updated_at) < TIMESTAMP '2025-07-01', 1, 2) AS load_no FROM src_orders GROUP BY 1)

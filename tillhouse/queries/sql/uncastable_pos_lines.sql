WITH $till_lines
SELECT order_id, store_id, product_id, quantity, load_date, if(quantity IS NULL, 'missing', 'not_integer') AS issue
FROM till_lines
WHERE units IS NULL

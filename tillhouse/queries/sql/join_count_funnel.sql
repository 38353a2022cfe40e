WITH completed AS (FROM shop_orders WHERE order_status = 'Completed'),
with_customer AS (FROM completed JOIN shop_customers USING (customer_id))
SELECT 1 AS step_no, 'orders' AS step_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count
FROM shop_orders
UNION ALL SELECT 2, 'completed', count(*), count(DISTINCT order_id) FROM completed
UNION ALL SELECT 3, 'with_customer', count(*), count(DISTINCT order_id) FROM with_customer
UNION ALL SELECT 4, 'with_items', count(*), count(DISTINCT order_id)
          FROM with_customer JOIN order_items USING (order_id)

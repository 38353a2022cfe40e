WITH $current_orders
SELECT store_id, $iso_date(order_date) AS sales_date, count(*) AS order_count, sum(quantity)::BIGINT AS total_quantity,
       sum(amount) AS total_sales
FROM current_orders
WHERE order_status = 'Completed' AND store_id IS NOT NULL AND sales_date IS NOT NULL AND quantity > 0 AND amount >= 0
GROUP BY ALL

WITH $current_orders,
$members
SELECT order_id, customer_name, product_name, quantity, price,
       (quantity::DECIMAL(19, 0) * price)::DECIMAL(23, 2) AS total_amount
FROM current_orders JOIN customers USING (customer_id) JOIN products USING (product_id)
WHERE order_status = 'Completed'

SELECT order_id, customer_name FROM shop_orders JOIN shop_customers USING (customer_id)

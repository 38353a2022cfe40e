WITH $star
SELECT row_number() OVER (ORDER BY order_id) AS sales_key, order_id, customer_key, product_key, store_key,
       strftime(sold_on, '%Y%m%d')::INTEGER AS date_key, quantity, amount, order_status
FROM facts JOIN customers USING (customer_id) JOIN products USING (product_id) JOIN stores USING (store_id)

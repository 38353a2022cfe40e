SELECT date_trunc('month', order_date)::DATE AS sales_month, region,
       sum(quantity::DECIMAL(19, 0) * unit_price) AS total_sales
FROM shop_orders JOIN shop_customers USING (customer_id) JOIN order_items USING (order_id)
WHERE order_status = 'Completed'
GROUP BY ALL

WITH $star,
$customer_versions
SELECT order_id AS sales_key, order_id, order_status, sold_on AS order_date, year(sold_on)::INTEGER AS year,
       monthname(sold_on) AS month_name, customer_id, customer_name, email, customers.city AS customer_city, country,
       product_id, product_name, category, price AS unit_price, store_id, store_name, region, stores.city AS store_city,
       quantity, amount
FROM facts JOIN customers USING (customer_id) JOIN products USING (product_id) JOIN stores USING (store_id)
JOIN (SELECT customer_id, max(effective_to) AS changed_at FROM customer_versions GROUP BY 1) USING (customer_id)
WHERE changed_at IS NULL OR changed_at <= facts.updated_at

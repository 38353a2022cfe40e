WITH $till_lines
SELECT order_id, sold_on AS order_date, customer_id, product_id, first_category AS category, store_id,
       units AS quantity, price AS unit_price, sales::DECIMAL(21, 2) AS sales_amount
FROM till_lines JOIN till_products USING (product_id)
WHERE loads

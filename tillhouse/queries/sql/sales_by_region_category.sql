WITH $star
SELECT region, category, sum(amount) AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM facts JOIN stores USING (store_id) JOIN products USING (product_id)
GROUP BY ALL

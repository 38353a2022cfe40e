WITH $star
SELECT store_id, store_name, region, city, count(*) AS order_count, sum(amount) AS total_sales
FROM facts JOIN stores USING (store_id)
GROUP BY ALL
ORDER BY total_sales DESC, store_id
LIMIT 1

WITH $star
SELECT customer_name, city, sum(amount) AS total_sales FROM facts JOIN customers USING (customer_id) GROUP BY ALL

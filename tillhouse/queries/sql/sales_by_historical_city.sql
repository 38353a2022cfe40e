WITH $star,
$customer_versions
SELECT date_trunc('month', sold_on)::DATE AS sales_month, city, count(*) AS order_count, sum(amount) AS total_sales
FROM facts
ASOF LEFT JOIN customer_moments AS c ON facts.customer_id = c.customer_id AND sold_on + INTERVAL 1 DAY > c.updated_at
GROUP BY ALL

WITH $feed
SELECT row_number() OVER (ORDER BY total_sales DESC, customer_id)::INTEGER AS sales_rank, *
FROM (SELECT customer_id, coalesce(sum(number), 0) AS total_sales FROM feed WHERE customer_id IS NOT NULL GROUP BY 1)
QUALIFY sales_rank <= 10

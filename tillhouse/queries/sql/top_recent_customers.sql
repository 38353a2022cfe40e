WITH $star
SELECT row_number() OVER (ORDER BY sum(amount) DESC, customer_id)::INTEGER AS sales_rank,
       customer_id, customer_name, sum(amount) AS total_amount
FROM facts JOIN customers USING (customer_id)
WHERE sold_on BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
GROUP BY customer_id, customer_name
QUALIFY sales_rank <= 5

WITH $till_lines
SELECT first_category AS category, sum(sales) AS total_sales
FROM till_lines JOIN till_products USING (product_id)
WHERE loads
GROUP BY first_category

WITH $members
SELECT row_number() OVER (ORDER BY is_recent, customer_id) AS customer_key,
       customer_id, customer_name, email, city, country, updated_at
FROM customers
JOIN (SELECT customer_id, min(updated_at) >= TIMESTAMP '2025-07-01' AS is_recent FROM src_customers GROUP BY 1)
    USING (customer_id)

WITH $members
SELECT row_no, order_id, customer_id, coalesce(c.customer_key, -1) AS customer_key,
       if(c.customer_key IS NULL, 'Unknown', c.customer_name) AS customer_name,
       CASE WHEN customer_id IS NULL THEN 'missing' WHEN c.customer_key IS NULL THEN 'not_found' ELSE 'matched' END
           AS match_status
FROM sales_feed LEFT JOIN customers AS c USING (customer_id)

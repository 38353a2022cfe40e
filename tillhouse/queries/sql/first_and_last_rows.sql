SELECT edge, row_number() OVER (PARTITION BY edge ORDER BY row_no)::INTEGER AS edge_position,
       row_no, order_id, customer_id, order_date, amount, city
FROM ((SELECT 'head' AS edge, * FROM sales_feed ORDER BY row_no LIMIT 5)
      UNION ALL (SELECT 'tail', * FROM sales_feed ORDER BY row_no DESC LIMIT 5))

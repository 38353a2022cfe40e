WITH $till_lines
SELECT store_id, load_date, count(*) AS line_count,
       count(*) FILTER (order_date IS NOT NULL AND sold_on IS NULL OR quantity IS NOT NULL AND units IS NULL
                        OR unit_price IS NOT NULL AND price IS NULL) AS bad_lines,
       if(bad_lines = 0, 'SUCCESS', 'FAILED') AS load_status, if(bad_lines = 0, sum(sales), NULL) AS sales_amount
FROM till_lines
GROUP BY store_id, load_date

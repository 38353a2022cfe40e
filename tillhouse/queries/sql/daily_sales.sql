WITH $feed
SELECT sold_on AS sales_date, coalesce(sum(number), 0) AS total_sales FROM feed WHERE sold_on IS NOT NULL GROUP BY ALL

WITH $feed
SELECT channel, isodow(sold_on) >= 6 AS is_weekend, count(*) AS row_count, count(DISTINCT sold_on) AS day_count,
       coalesce(sum(number), 0) AS total_sales, total_sales::DOUBLE / day_count AS sales_per_day
FROM feed
WHERE sold_on IS NOT NULL AND channel IS NOT NULL
GROUP BY 1, 2

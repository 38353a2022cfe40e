WITH $feed
SELECT file_date, count(*) AS row_count, count(*) - count(order_id) AS missing_order_ids,
       count(*) - count(customer_id) AS missing_customers, count(*) - count(sold_on) AS invalid_dates,
       count(*) - count(number) AS missing_amounts, count(*) FILTER (number <= 0) AS invalid_amounts,
       count(*) FILTER (sold_on < file_date) AS late_rows
FROM feed
GROUP BY file_date

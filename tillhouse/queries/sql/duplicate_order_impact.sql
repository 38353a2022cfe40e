WITH $feed
SELECT order_id, count(*) AS row_count, first_row_no,
       count(DISTINCT (customer_id, order_date, amount, city, payment_mode, channel, is_refund)) = 1 AS is_exact_copy,
       coalesce(sum(number) FILTER (row_no > first_row_no), 0) AS overcounted_amount
FROM (SELECT *, min(row_no) OVER (PARTITION BY order_id) AS first_row_no FROM feed WHERE order_id IS NOT NULL)
GROUP BY order_id, first_row_no
HAVING count(*) > 1

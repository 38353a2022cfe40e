WITH $feed
SELECT city, NULL AS payment_mode, coalesce(sum(number), 0) AS total_sales
FROM feed WHERE city IS NOT NULL GROUP BY city
UNION ALL
SELECT city, payment_mode, coalesce(sum(number), 0)
FROM feed WHERE city IS NOT NULL AND payment_mode IS NOT NULL GROUP BY ALL

WITH $star,
purchases AS (
    SELECT *, date_trunc('month', min(sold_on) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM facts
    WHERE order_status = 'Completed'
)
SELECT cohort_month, date_diff('month', cohort_month, sold_on)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, sum(amount) AS total_sales
FROM purchases
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM purchases GROUP BY 1) USING (cohort_month)
GROUP BY ALL

WITH $judged_orders,
traced AS (
    SELECT *, CASE
        WHEN rejection_reason IS NOT NULL THEN rejection_reason
        WHEN copy_no > 1 THEN 'Repeated'
        WHEN rank() OVER (PARTITION BY order_id, rejection_reason ORDER BY $latest_order_first) = 1 THEN 'Loaded'
        ELSE 'Superseded' END AS outcome
    FROM (SELECT *, row_number() OVER (PARTITION BY judged_orders) AS copy_no FROM judged_orders)
)
SELECT date_trunc('month', sold_on)::DATE AS sales_month, outcome, count(*) AS row_count,
       coalesce(sum(amount), 0) AS total_amount
FROM traced
GROUP BY ALL

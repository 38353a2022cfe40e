WITH current_shop_orders AS (
    SELECT * FROM shop_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
                 order_status DESC NULLS LAST) = 1
)
SELECT date_trunc('month', order_date)::DATE AS sales_month, region, count(DISTINCT order_id) AS total_orders,
       sum(quantity::DECIMAL(19, 0) * unit_price) AS total_sales
FROM current_shop_orders JOIN shop_customers USING (customer_id) JOIN order_items USING (order_id)
WHERE order_status = 'Completed' AND order_date IS NOT NULL
GROUP BY ALL

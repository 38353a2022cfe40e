WITH dates(table_name, sold_on, is_row) AS (
    SELECT 'src_orders', $any_date(order_date), true FROM src_orders
    UNION ALL SELECT 'pos_lines', $any_date(order_date), true FROM pos_lines
    UNION ALL SELECT 'sales_feed', $any_date(order_date), true FROM sales_feed
    UNION ALL SELECT 'shop_orders', order_date, true FROM shop_orders
    UNION ALL SELECT unnest(['src_orders', 'pos_lines', 'sales_feed', 'shop_orders']), NULL, NULL
)
SELECT table_name, min(sold_on) AS min_date, max(sold_on) AS max_date,
       (DATE '2026-01-08' - max(sold_on))::INTEGER AS days_behind,
       count(sold_on) AS dated_rows, count(is_row) - count(sold_on) AS undated_rows
FROM dates
GROUP BY table_name

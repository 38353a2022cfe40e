WITH keyed(table_name, key_value, whole_row, updated_at) AS (
    SELECT 'src_customers', customer_id, to_json(t), updated_at FROM src_customers AS t
    UNION ALL SELECT 'src_products', product_id, to_json(t), updated_at FROM src_products AS t
    UNION ALL SELECT 'src_stores', store_id, to_json(t), updated_at FROM src_stores AS t
    UNION ALL SELECT 'src_orders', order_id, to_json(t), updated_at FROM src_orders AS t
    UNION ALL SELECT 'shop_orders', order_id, to_json(t), updated_at FROM shop_orders AS t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       count(DISTINCT updated_at) AS distinct_times
FROM keyed
GROUP BY ALL
HAVING count(*) > 1

WITH joins(left_table, right_table, join_column) AS (
    VALUES ('src_orders', 'src_customers', 'customer_id'), ('src_orders', 'src_products', 'product_id'),
           ('shop_orders', 'order_items', 'order_id'), ('src_orders', 'shop_orders', 'customer_id')
),
ids(table_name, column_name, id) AS (
    SELECT 'src_orders', 'customer_id', customer_id FROM src_orders
    UNION ALL SELECT 'src_orders', 'product_id', product_id FROM src_orders
    UNION ALL SELECT 'src_customers', 'customer_id', customer_id FROM src_customers
    UNION ALL SELECT 'src_products', 'product_id', product_id FROM src_products
    UNION ALL SELECT 'shop_orders', 'order_id', order_id FROM shop_orders
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items
),
partnered AS (
    SELECT joins.*, table_name = left_table AS is_left,
           count(id) OVER (PARTITION BY left_table, right_table, id)
               - count(id) OVER (PARTITION BY left_table, right_table, id, table_name) AS partners
    FROM joins LEFT JOIN ids ON column_name = join_column AND table_name IN (left_table, right_table)
)
SELECT left_table, right_table, join_column, count(*) FILTER (is_left) AS left_rows,
       count(*) FILTER (NOT is_left) AS right_rows, coalesce(sum(partners) FILTER (is_left), 0)::BIGINT AS joined_rows,
       count(*) FILTER (is_left AND partners = 0) AS left_unmatched,
       count(*) FILTER (NOT is_left AND partners = 0) AS right_unmatched,
       count(*) FILTER (is_left AND partners > 1) AS left_multiplied,
       coalesce(max(partners) FILTER (is_left), 0) AS max_matches
FROM partnered
GROUP BY ALL

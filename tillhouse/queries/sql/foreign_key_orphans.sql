WITH orphans(table_name, column_name, missing_id) AS (
    SELECT 'src_orders', 'customer_id', customer_id FROM src_orders ANTI JOIN src_customers USING (customer_id)
    UNION ALL SELECT 'src_orders', 'product_id', product_id FROM src_orders ANTI JOIN src_products USING (product_id)
    UNION ALL SELECT 'src_orders', 'store_id', store_id FROM src_orders ANTI JOIN src_stores USING (store_id)
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id
              FROM shop_orders ANTI JOIN shop_customers USING (customer_id)
    UNION ALL SELECT 'order_items', 'order_id', order_id FROM order_items ANTI JOIN shop_orders USING (order_id)
    UNION ALL SELECT 'order_items', 'product_id', product_id FROM order_items ANTI JOIN src_products USING (product_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_id IS NOT NULL GROUP BY ALL

current_orders AS (
    SELECT * FROM src_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY $latest_order_first) = 1
)

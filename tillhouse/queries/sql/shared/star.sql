$judged_orders,
$members,
facts AS (
    SELECT * FROM judged_orders
    WHERE rejection_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY $latest_order_first) = 1
)

SELECT *, (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS order_total FROM order_items

updated_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST, store_id DESC NULLS LAST,
order_date DESC NULLS LAST, quantity DESC NULLS LAST, amount DESC NULLS LAST, order_status DESC NULLS LAST

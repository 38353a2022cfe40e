WITH $customer_versions
SELECT order_id, o.customer_id, updated_at, effective_from, customer_name, city, country
FROM src_orders AS o
ASOF LEFT JOIN customer_versions AS v ON o.customer_id = v.customer_id AND updated_at >= effective_from

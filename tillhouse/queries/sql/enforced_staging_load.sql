WITH customers AS (
    SELECT customer_id, min(updated_at) AS since FROM src_customers
    WHERE length(trim(customer_name, ' ')) <= 150 AND length(lower(email)) <= 255
      AND coalesce(greatest(length(city), length(country)), 0) <= 100
    GROUP BY customer_id
),
products AS (
    SELECT product_id, min(updated_at) AS since FROM src_products
    WHERE length(trim(product_name, ' ')) <= 200 AND coalesce(length(category), 0) <= 100 AND price IS NOT NULL
    GROUP BY product_id
),
stores AS (
    SELECT store_id, min(updated_at) AS since FROM src_stores
    WHERE length(trim(store_name, ' ')) <= 150 AND coalesce(greatest(length(region), length(city)), 0) <= 100
    GROUP BY store_id
),
sound AS (
    SELECT src_orders.*, $iso_date(order_date) AS sold_on, updated_at >= TIMESTAMP '2025-07-01' AS in_second_load
    FROM src_orders JOIN customers USING (customer_id) JOIN products USING (product_id) JOIN stores USING (store_id)
    WHERE sold_on IS NOT NULL AND quantity > 0 AND amount >= 0 AND length(order_status) <= 50
      AND (in_second_load OR greatest(customers.since, products.since, stores.since) < TIMESTAMP '2025-07-01')
)
SELECT * EXCLUDE (sold_on, in_second_load) REPLACE (sold_on AS order_date),
       if(in_second_load, TIMESTAMP '2026-01-08', TIMESTAMP '2025-07-01') AS processed_at
FROM sound
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY in_second_load, $latest_order_first) = 1

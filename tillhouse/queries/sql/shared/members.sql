customers AS (
    SELECT $cleaned_customer, row_number() OVER (ORDER BY customer_id) AS customer_key
    FROM (FROM src_customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY $latest_customer_first) = 1)
),
products AS (
    SELECT * REPLACE (trim(product_name, ' ') AS product_name), row_number() OVER (ORDER BY product_id) AS product_key
    FROM (FROM src_products QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY updated_at DESC, product_name DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) = 1)
),
stores AS (
    SELECT * REPLACE (trim(store_name, ' ') AS store_name), row_number() OVER (ORDER BY store_id) AS store_key
    FROM (FROM src_stores QUALIFY row_number() OVER (
        PARTITION BY store_id
        ORDER BY updated_at DESC, store_name DESC NULLS LAST, region DESC NULLS LAST, city DESC NULLS LAST) = 1)
)

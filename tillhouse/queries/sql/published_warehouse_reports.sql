WITH $star,
sources AS (
    SELECT 'orders' AS name, count(*) AS n FROM src_orders
    UNION ALL SELECT 'customers', count(*) FROM src_customers
    UNION ALL SELECT 'products', count(*) FROM src_products
    UNION ALL SELECT 'stores', count(*) FROM src_stores
),
published AS (
    SELECT unnest(['src_', 'stg_']) || name AS name, n FROM sources
    UNION ALL SELECT 'rejected_orders', count(rejection_reason) FROM judged_orders
    UNION ALL SELECT 'dim_date', count(DISTINCT sold_on) FROM judged_orders
    UNION ALL SELECT 'dim_customer', count(*) FROM customers
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'dim_store', count(*) FROM stores
    UNION ALL SELECT unnest(['fct_sales', 'vw_sales_detail']), count(*) FROM facts
    UNION ALL SELECT 'pipeline_audit', 5
)
SELECT 'region_category' AS report, region AS group_1, category AS group_2, count(*) AS record_count,
       sum(amount) AS total_sales, sum(quantity) AS total_quantity
FROM facts JOIN stores USING (store_id) JOIN products USING (product_id)
GROUP BY region, category
UNION ALL SELECT 'customer', customer_name, city, count(*), sum(amount), sum(quantity)
FROM facts JOIN customers USING (customer_id)
GROUP BY customer_name, city
UNION ALL SELECT 'tables', name, NULL, n, NULL, NULL FROM published

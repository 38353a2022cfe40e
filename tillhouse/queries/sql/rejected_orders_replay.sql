WITH arrivals AS (
    SELECT *, CASE WHEN customer_at IS NULL OR customer_at > updated_at THEN 'Customer not found'
                   WHEN product_at IS NULL OR product_at > updated_at THEN 'Product not found'
                   WHEN store_at IS NULL OR store_at > updated_at THEN 'Store not found' END AS rejection_reason
    FROM (SELECT DISTINCT * FROM src_orders)
    LEFT JOIN (SELECT customer_id, min(updated_at) AS customer_at FROM src_customers GROUP BY 1) USING (customer_id)
    LEFT JOIN (SELECT product_id, min(updated_at) AS product_at FROM src_products GROUP BY 1) USING (product_id)
    LEFT JOIN (SELECT store_id, min(updated_at) AS store_at FROM src_stores GROUP BY 1) USING (store_id)
    WHERE $iso_date(order_date) IS NOT NULL AND quantity > 0 AND amount >= 0
      AND customer_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
)
SELECT * EXCLUDE (customer_at, product_at, store_at),
       CASE WHEN customer_at IS NOT NULL AND product_at IS NOT NULL AND store_at IS NOT NULL
            THEN greatest(customer_at, product_at, store_at) END AS released_at
FROM arrivals
WHERE rejection_reason IS NOT NULL

judged_orders AS (
    SELECT *, CASE WHEN sold_on IS NULL THEN 'Invalid order date'
                   WHEN quantity IS NULL OR quantity <= 0 THEN 'Invalid quantity'
                   WHEN (customer_id IN (SELECT customer_id FROM src_customers)) IS NOT TRUE THEN 'Customer not found'
                   WHEN (product_id IN (SELECT product_id FROM src_products)) IS NOT TRUE THEN 'Product not found'
                   WHEN (store_id IN (SELECT store_id FROM src_stores)) IS NOT TRUE THEN 'Store not found'
                   WHEN amount IS NULL OR amount < 0 THEN 'Invalid amount' END AS rejection_reason
    FROM (SELECT *, $iso_date(order_date) AS sold_on FROM src_orders)
)

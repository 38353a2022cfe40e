WITH $judged_orders,
batch_customers AS (
    SELECT $cleaned_customer
    FROM (SELECT *, $batch_no AS opened_in FROM src_customers
          QUALIFY row_number() OVER (PARTITION BY customer_id, opened_in ORDER BY $latest_customer_first) = 1)
),
versions AS (
    SELECT customer_id, opened_in, updated_at AS customer_from,
           lead(opened_in) OVER (PARTITION BY customer_id ORDER BY opened_in) AS closed_in
    FROM (FROM batch_customers
          QUALIFY [customer_name, email, city, country] IS DISTINCT FROM
                  lag([customer_name, email, city, country]) OVER (PARTITION BY customer_id ORDER BY opened_in))
),
facts AS (
    SELECT *
    FROM (SELECT *, $batch_no AS batch_no FROM judged_orders WHERE rejection_reason IS NULL)
    JOIN (SELECT customer_id, min($batch_no) AS customer_batch FROM src_customers GROUP BY 1) USING (customer_id)
    JOIN (SELECT product_id, min($batch_no) AS product_batch FROM src_products GROUP BY 1) USING (product_id)
    JOIN (SELECT store_id, min($batch_no) AS store_batch FROM src_stores GROUP BY 1) USING (store_id)
    WHERE batch_no >= greatest(customer_batch, product_batch, store_batch)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_no, $latest_order_first) = 1
)
SELECT row_number() OVER (ORDER BY batch_no, order_id) AS sales_key, order_id, batch_no, customer_id, customer_from,
       closed_in IS NULL AS customer_is_current, product_id, store_id,
       strftime(sold_on, '%Y%m%d')::INTEGER AS date_key, quantity, amount, order_status
FROM facts JOIN versions USING (customer_id)
WHERE opened_in <= batch_no AND (closed_in IS NULL OR batch_no < closed_in)

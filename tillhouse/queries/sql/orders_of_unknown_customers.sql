SELECT * FROM src_orders ANTI JOIN src_customers USING (customer_id) WHERE customer_id IS NOT NULL

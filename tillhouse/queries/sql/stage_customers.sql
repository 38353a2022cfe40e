SELECT $cleaned_customer, TIMESTAMP '2026-01-08' AS processed_at FROM src_customers

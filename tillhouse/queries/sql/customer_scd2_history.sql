WITH $customer_versions
SELECT row_number() OVER (ORDER BY effective_from >= TIMESTAMP '2025-07-01', customer_id,
       effective_from) AS customer_key,
       *, effective_to IS NULL AS is_current
FROM customer_versions

WITH $star,
counts AS (
    SELECT count(*) AS n, count(rejection_reason) AS rejects, (SELECT count(*) FROM facts) AS loaded,
           (SELECT count(*) FROM src_customers) + (SELECT count(*) FROM src_products)
               + (SELECT count(*) FROM src_stores) AS member_rows,
           (SELECT count(*) FROM customers) + (SELECT count(*) FROM products) + (SELECT count(*) FROM stores) AS members
    FROM judged_orders
)
SELECT unnest([1, 2, 3, 4, 5])::BIGINT AS audit_id,
       unnest(['Source', 'Staging', 'Rejected', 'Dimensions', 'Fact']) AS layer_name,
       unnest([n, n, n, member_rows, n]) AS input_count,
       unnest([n, n, n - rejects, members, loaded]) AS output_count,
       unnest([0, 0, rejects, 0, rejects]) AS rejected_count,
       'SUCCESS' AS status, TIMESTAMP '2026-01-08' AS execution_time
FROM counts

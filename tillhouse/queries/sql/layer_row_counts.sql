WITH $star
SELECT 'src_orders' AS table_name, count(*) AS record_count FROM src_orders
UNION ALL SELECT 'stg_orders', count(*) FROM judged_orders
UNION ALL SELECT 'rejected_orders', count(rejection_reason) FROM judged_orders
UNION ALL SELECT 'fct_sales', count(*) FROM facts

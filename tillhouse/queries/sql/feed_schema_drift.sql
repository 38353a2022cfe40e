WITH $feed
SELECT 'wrong_type' AS issue, 'order_date' AS column_name, count(order_date) - count(sold_on) AS bad_values FROM feed
UNION ALL SELECT 'wrong_type', 'amount', count(amount) - count(number) FROM feed
UNION ALL SELECT 'extra', column_name, NULL FROM information_schema.columns
          WHERE table_name = 'sales_feed' AND column_name NOT IN ('order_id', 'customer_id', 'order_date', 'amount')

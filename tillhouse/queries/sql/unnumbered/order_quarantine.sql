WITH $judged_orders
SELECT * EXCLUDE (updated_at, sold_on), TIMESTAMP '2026-01-08' AS rejected_at
FROM judged_orders
WHERE rejection_reason IS NOT NULL

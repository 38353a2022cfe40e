WITH $feed,
checks(check_no, check_name, column_name, violations, fault) AS (
    SELECT 1, 'not_null', 'order_id', count(*), 'null' FROM feed WHERE order_id IS NULL
    UNION ALL SELECT 2, 'not_null', 'customer_id', count(*), 'null' FROM feed WHERE customer_id IS NULL
    UNION ALL SELECT 3, 'positive', 'amount', count(*), 'invalid' FROM feed WHERE number <= 0
)
SELECT * EXCLUDE (fault), violations = 0 AS passed,
       if(violations = 0, NULL, printf('%s has %d %s values', column_name, violations, fault)) AS message
FROM checks

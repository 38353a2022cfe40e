WITH $feed,
findings(finding, affected_rows, recommended_rule, priority) AS (
    SELECT 'duplicate_order_id', count(*) - count(DISTINCT [order_id]), 'deduplicate', 'High' FROM feed
    UNION ALL SELECT 'invalid_amount', count(*), 'reject', 'High' FROM feed WHERE number <= 0
    UNION ALL SELECT 'invalid_date', count(*), 'quarantine', 'Medium' FROM feed WHERE sold_on IS NULL
    UNION ALL SELECT 'missing_customer_id', count(*), 'exception_table', 'Medium' FROM feed WHERE customer_id IS NULL
    UNION ALL SELECT 'city_skew', count(city), 'review_partitioning', 'Medium' FROM feed
              GROUP BY city HAVING count(city) >= 0.8 * (SELECT count(*) FROM feed)
)
SELECT finding, affected_rows, 100.0 * affected_rows / (SELECT count(*) FROM feed) AS percent, recommended_rule,
       priority
FROM findings
WHERE affected_rows > 0

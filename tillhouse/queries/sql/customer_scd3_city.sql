WITH $customer_versions,
$members,
moves AS (
    SELECT customer_id, lag(city) OVER by_time AS previous_city, updated_at AS moved_at
    FROM customer_moments
    WINDOW by_time AS (PARTITION BY customer_id ORDER BY updated_at)
    QUALIFY row_number() OVER by_time > 1 AND city IS DISTINCT FROM previous_city
)
SELECT customer_id, city AS current_city, previous_city, moved_at
FROM customers
LEFT JOIN (FROM moves QUALIFY moved_at = max(moved_at) OVER (PARTITION BY customer_id)) USING (customer_id)

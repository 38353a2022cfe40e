WITH days AS (
    SELECT unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT $iso_date(order_date) AS sold_on FROM src_orders)
)
SELECT $calendar_columns FROM days

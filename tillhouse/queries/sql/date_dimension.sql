SELECT $calendar_columns
FROM (SELECT DISTINCT $iso_date(order_date) AS full_date FROM src_orders)
WHERE full_date IS NOT NULL

feed AS (
    SELECT *, try_cast($decimal_numeral(amount) AS DECIMAL(14, 2)) AS number, $any_date(order_date) AS sold_on
    FROM sales_feed
)

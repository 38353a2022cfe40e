till_lines AS (
    SELECT *, units::DECIMAL(19, 0) * price AS sales,
           customer_id IS NOT NULL AND product_id IS NOT NULL AND store_id IS NOT NULL
               AND sold_on IS NOT NULL AND units IS NOT NULL AND price IS NOT NULL AS loads
    FROM (SELECT *, $iso_date(order_date) AS sold_on,
                 try_cast($integer_numeral(quantity) AS INTEGER) AS units,
                 try_cast($decimal_numeral(unit_price) AS DECIMAL(10, 2)) AS price,
                 try_cast($decimal_numeral(discount) AS DECIMAL(10, 2)) AS reduction,
                 try_cast($decimal_numeral(unit_cost) AS DECIMAL(10, 2)) AS bought_for
          FROM pos_lines)
),
till_products AS (
    SELECT product_id, category AS first_category FROM pos_lines
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY load_date, product_name DESC NULLS LAST, category DESC NULLS LAST) = 1
)

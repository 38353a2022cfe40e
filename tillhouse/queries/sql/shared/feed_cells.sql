feed_cells AS (
    SELECT row_no,
           unnest(['order_id', 'customer_id', 'order_date', 'amount', 'city', 'payment_mode', 'channel', 'is_refund'])
               AS column_name,
           unnest([order_id::VARCHAR, customer_id::VARCHAR, order_date, amount, city, payment_mode, channel,
                   is_refund::VARCHAR]) AS cell
    FROM sales_feed
),
feed_columns(column_name, data_type) AS (
    VALUES ('order_id', 'bigint'), ('customer_id', 'bigint'), ('order_date', 'string'), ('amount', 'string'),
           ('city', 'string'), ('payment_mode', 'string'), ('channel', 'string'), ('is_refund', 'boolean')
)

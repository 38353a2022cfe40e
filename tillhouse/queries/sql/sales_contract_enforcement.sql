WITH $feed,
verdicts AS (
    SELECT row_no, order_id, concat_ws(',',
        if(order_id IS NULL, 'missing_order_id', NULL),
        if(order_id IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY order_id), 'duplicate_order_id', NULL),
        if(customer_id IS NULL, 'missing_customer_id', NULL),
        if(sold_on IS NULL, 'invalid_date', NULL),
        if(number IS NULL, 'missing_amount', NULL),
        if(number < 0 AND is_refund IS NOT TRUE, 'negative_amount', NULL)) AS broken
    FROM feed
)
SELECT row_no, order_id, if(broken = '', 'accepted', 'exception') AS destination, nullif(broken, '') AS broken_rules
FROM verdicts

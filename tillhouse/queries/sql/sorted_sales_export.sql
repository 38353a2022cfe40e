WITH $feed
SELECT row_number() OVER (ORDER BY number DESC NULLS LAST, row_no) AS sort_position, row_no, order_id, number AS amount
FROM feed

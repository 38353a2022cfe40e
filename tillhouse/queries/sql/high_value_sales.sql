WITH $amount_quantiles
SELECT row_no, order_id, customer_id, number AS amount, quantile::DOUBLE AS threshold
FROM feed JOIN amount_quantiles ON percentile = 95 AND number > quantile

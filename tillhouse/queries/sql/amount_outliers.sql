WITH $amount_quantiles,
limits AS (
    SELECT min(quantile) - 1.5 * (max(quantile) - min(quantile)) AS lowest,
           max(quantile) + 1.5 * (max(quantile) - min(quantile)) AS highest
    FROM amount_quantiles
    WHERE percentile IN (25, 75)
)
SELECT row_no, order_id, number AS amount, if(number < lowest, 'low', 'high') AS side,
       lowest::DOUBLE AS lower_limit, highest::DOUBLE AS upper_limit
FROM feed JOIN limits ON number NOT BETWEEN lowest AND highest

WITH $feed
SELECT count(number) AS amount_count, avg(number) AS mean_amount, stddev_samp(number) AS std_amount,
       min(number) AS min_amount, quantile_cont(number::DOUBLE, 0.25) AS q1, quantile_cont(number::DOUBLE, 0.5) AS q2,
       quantile_cont(number::DOUBLE, 0.75) AS q3, max(number) AS max_amount
FROM feed

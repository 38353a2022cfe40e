$feed,
sorted_amounts AS (
    SELECT number, row_number() OVER (ORDER BY number) - 1 AS place, count(*) OVER () AS n,
           lead(number, 1, number) OVER (ORDER BY number) AS next_number
    FROM feed
    WHERE number IS NOT NULL
),
amount_quantiles AS (
    SELECT percentile, number + (next_number - number) * (((n - 1) * percentile % 100)::DECIMAL(20,
           0) * 0.01) AS quantile
    FROM sorted_amounts
    JOIN (VALUES (25), (50), (75), (95)) AS levels(percentile) ON place = (n - 1) * percentile // 100
)

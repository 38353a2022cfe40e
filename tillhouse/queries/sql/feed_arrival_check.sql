WITH deliveries AS (
    SELECT parts[3] AS feed, $iso_date(folder) AS business_date, modified_at
    FROM (SELECT *, string_split(object_key, '/') AS parts, parts[4] AS folder FROM lake_objects)
    WHERE regexp_full_match(object_key, 'raw/sales/[^/]+/[^/]+/[^/]*\.(csv|json)') AND business_date IS NOT NULL
),
expected AS (
    SELECT feed, unnest(generate_series(DATE '2025-12-22', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS business_date
    FROM (SELECT DISTINCT feed FROM deliveries)
)
SELECT feed, business_date, count(modified_at) AS file_count, min(modified_at) AS first_arrival,
       CASE WHEN file_count = 0 THEN 'missing' WHEN first_arrival < business_date + INTERVAL 25 HOUR THEN 'on_time'
            ELSE 'late' END AS arrival_status
FROM expected LEFT JOIN deliveries USING (feed, business_date)
GROUP BY feed, business_date

WITH readings AS (
    SELECT row_no, order_date, $iso_date(order_date) AS iso,
           $iso_date(month_first_text) AS month_first, $iso_date(day_first_text) AS day_first
    FROM (SELECT *, nullif(regexp_replace(order_date, '^(..)/(..)/(....)\z', '\3-\1-\2'),
                 order_date) AS month_first_text,
                 nullif(regexp_replace(order_date, '^(..)/(..)/(....)\z', '\3-\2-\1'), order_date) AS day_first_text
          FROM sales_feed)
)
SELECT CASE WHEN order_date IS NULL THEN 'missing' WHEN iso IS NOT NULL THEN 'yyyy-MM-dd'
            WHEN month_first <> day_first THEN 'ambiguous' WHEN month_first IS NOT NULL THEN 'MM/dd/yyyy'
            WHEN day_first IS NOT NULL THEN 'dd/MM/yyyy' ELSE 'invalid' END AS date_format,
       count(*) AS row_count, 100.0 * count(*) / sum(count(*)) OVER () AS percent,
       arg_min(order_date, row_no) AS sample_value
FROM readings
GROUP BY 1

WITH $feed_cells
SELECT column_name, cell AS column_value, count(*) AS row_count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS percent
FROM feed_cells
WHERE column_name IN ('city', 'payment_mode') AND cell IS NOT NULL
GROUP BY column_name, cell

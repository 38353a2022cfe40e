WITH $feed_cells
SELECT column_name, cell AS top_value, count(*) AS top_count, count(*) / sum(count(*)) OVER whole_column AS top_share,
       count(*) OVER whole_column AS distinct_values, top_share >= 0.8 AS is_skewed
FROM feed_cells
GROUP BY column_name, cell
WINDOW whole_column AS (PARTITION BY column_name)
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell NULLS FIRST) = 1

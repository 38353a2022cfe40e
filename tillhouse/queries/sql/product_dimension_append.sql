WITH sent AS (
    SELECT DISTINCT product_id, product_name, category, brand, true AS is_active,
           if(load_date < TIMESTAMP '2025-07-01', TIMESTAMP '2025-07-01', TIMESTAMP '2026-01-08') AS created_date
    FROM pos_lines
)
SELECT row_number() OVER (
           ORDER BY created_date, product_id NULLS FIRST, product_name NULLS FIRST, category NULLS FIRST,
                    brand NULLS FIRST
       ) AS product_key, *
FROM sent
WHERE NOT EXISTS (FROM sent AS stored
    WHERE stored.product_id = sent.product_id AND stored.created_date < sent.created_date)

WITH sides AS (
    SELECT $cleaned_customer
    FROM (SELECT *, updated_at >= TIMESTAMP '2025-07-01' AS is_staged FROM src_customers
          QUALIFY row_number() OVER (PARTITION BY customer_id, is_staged ORDER BY $latest_customer_first) = 1)
),
compared AS (
    SELECT customer_id,
           concat_ws(',', if(s.customer_name IS DISTINCT FROM w.customer_name, 'customer_name', NULL),
                     if(s.email IS DISTINCT FROM w.email, 'email', NULL),
                     if(s.city IS DISTINCT FROM w.city, 'city', NULL),
                     if(s.country IS DISTINCT FROM w.country, 'country', NULL)) AS differing,
           CASE WHEN w.updated_at IS NULL THEN 'new' WHEN s.updated_at IS NULL THEN 'absent'
                WHEN differing = '' THEN 'unchanged' ELSE 'changed' END AS change_type
    FROM (FROM sides WHERE is_staged) AS s FULL JOIN (FROM sides WHERE NOT is_staged) AS w USING (customer_id)
)
SELECT customer_id, change_type, if(change_type = 'changed', differing, NULL) AS changed_columns FROM compared

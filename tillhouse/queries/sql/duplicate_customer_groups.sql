WITH RECURSIVE holders AS (
    SELECT DISTINCT customer_id, min(customer_id) OVER (PARTITION BY address) AS first_holder
    FROM (SELECT customer_id, lower(trim(email, ' ')) AS address FROM src_customers)
    WHERE contains(address, '@') AND address <> 'none@till.example'
),
links(here, there) AS (FROM holders UNION SELECT first_holder, customer_id FROM holders),
-- Only an id without a smaller neighbour can be the smallest of its group.
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id
    FROM src_customers WHERE customer_id NOT IN (SELECT here FROM links WHERE there < here)
    UNION
    SELECT there, origin FROM reached JOIN links ON customer_id = here WHERE origin < there
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id

WITH $csv_files
SELECT object_key, record_no, max(given) FILTER (bare = 'orderid') AS order_id,
       max(given) FILTER (bare = 'customerid') AS customer_id, max(given) FILTER (bare = 'orderdate') AS order_date,
       max(given) FILTER (bare = 'amount') AS amount, max(given) FILTER (bare = 'city') AS city
FROM (SELECT *, regexp_replace(lower(heading), '[^\pL\pN]', '', 'g') AS bare,
             if(bare IN ('orderid', 'customerid', 'orderdate', 'amount', 'city'), bare, NULL) AS mapped
      FROM csv_cells)
GROUP BY object_key, record_no
HAVING count(mapped) = count(DISTINCT mapped)

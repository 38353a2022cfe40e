WITH $till_lines
SELECT date_trunc('month', sold_on)::DATE AS sales_month, count(*) AS line_count,
       sum(sales) AS total_sales, avg(sales) AS avg_sales, sum(units)::BIGINT AS total_quantity,
       avg(units) AS avg_quantity,
       sum(reduction) AS total_discount, avg(reduction) AS avg_discount,
       sum(sales * 0.18) AS total_tax, avg(sales * 0.18) AS avg_tax
FROM till_lines
WHERE loads
GROUP BY ALL

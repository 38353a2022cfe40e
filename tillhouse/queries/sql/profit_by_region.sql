WITH $till_lines
SELECT region, count(bought_for) AS costed_lines, count(*) - count(bought_for) AS uncosted_lines,
       sum(sales) FILTER (bought_for IS NOT NULL) AS total_sales, sum(units::DECIMAL(19, 0) * bought_for) AS total_cost,
       total_sales - total_cost AS profit
FROM till_lines
WHERE loads
GROUP BY region

SELECT CASE grouping(y, q, m) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS level,
       y AS year, q AS quarter, m AS month,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(line_revenue) AS DOUBLE) AS revenue
FROM (SELECT CAST(year(purchase_date) AS INTEGER) AS y, CAST(quarter(purchase_date) AS INTEGER) AS q,
             CAST(month(purchase_date) AS INTEGER) AS m, line_revenue FROM sales_lines)
GROUP BY ROLLUP (y, q, m)

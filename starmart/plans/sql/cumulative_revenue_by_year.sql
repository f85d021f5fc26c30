SELECT calendar_date, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS year_to_date
FROM (SELECT purchase_date AS calendar_date, sum(line_revenue) AS rev FROM sales_lines GROUP BY 1)

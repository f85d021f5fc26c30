, monthly AS (
    SELECT category, date_trunc('month', purchase_date) AS m, sum(line_revenue) AS rev
    FROM sales_lines GROUP BY 1, 2
)
SELECT a.category, strftime(a.m, '%Y-%m') AS year_month,
       CAST(a.rev AS DOUBLE) AS revenue, CAST(b.rev AS DOUBLE) AS prev_revenue,
       CASE WHEN b.rev <> 0 THEN CAST((a.rev - b.rev) AS DOUBLE) / CAST(b.rev AS DOUBLE) END AS growth
FROM monthly a LEFT JOIN monthly b
  ON a.category = b.category AND b.m = a.m - INTERVAL 1 MONTH

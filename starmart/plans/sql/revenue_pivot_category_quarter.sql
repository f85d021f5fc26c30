SELECT category,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE quarter(purchase_date) = 1), 0) AS DOUBLE) AS q1,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE quarter(purchase_date) = 2), 0) AS DOUBLE) AS q2,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE quarter(purchase_date) = 3), 0) AS DOUBLE) AS q3,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE quarter(purchase_date) = 4), 0) AS DOUBLE) AS q4,
       CAST(sum(line_revenue) AS DOUBLE) AS total
FROM sales_lines WHERE year(purchase_date) = 2017 GROUP BY category

SELECT CAST(year(purchase_date) AS INTEGER) AS year, category,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(line_revenue) AS DOUBLE) AS revenue
FROM sales_lines GROUP BY 1, 2

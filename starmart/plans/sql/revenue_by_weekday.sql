SELECT CAST(year(purchase_date) AS INTEGER) AS year,
       CAST(dayofweek(purchase_date) + 1 AS INTEGER) AS weekday,
       strftime(purchase_date, '%A') AS weekday_name,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(line_revenue) AS DOUBLE) AS revenue
FROM sales_lines GROUP BY 1, 2, 3

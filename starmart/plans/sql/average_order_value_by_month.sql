SELECT strftime(purchase_date, '%Y-%m') AS year_month,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(line_revenue) AS DOUBLE) AS revenue,
       CAST(sum(line_revenue) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value,
       count(*) / count(DISTINCT order_id) AS lines_per_order
FROM sales_lines GROUP BY 1

SELECT upper(trim(customer_state)) AS state,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS buyers,
       CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(line_revenue) AS DOUBLE) AS revenue,
       CAST(sum(line_revenue) AS DOUBLE) / (SELECT CAST(sum(line_revenue) AS DOUBLE) FROM sales_lines) AS share
FROM sales_lines GROUP BY 1

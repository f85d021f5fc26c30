SELECT customer_unique_id, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(count(*) AS BIGINT) AS lines, CAST(sum(line_revenue) AS DOUBLE) AS revenue,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
       CAST(sum(line_revenue) AS DOUBLE) / count(DISTINCT order_id) AS avg_order_value
FROM sales_lines GROUP BY 1

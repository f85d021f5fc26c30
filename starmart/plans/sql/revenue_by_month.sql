SELECT CAST(year(purchase_date) AS INTEGER) AS year, CAST(month(purchase_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS price_total,
       CAST(sum(CAST(freight AS DECIMAL(18, 2))) AS DOUBLE) AS freight_total,
       CAST(sum(line_revenue) AS DOUBLE) AS revenue
FROM sales_lines GROUP BY 1, 2

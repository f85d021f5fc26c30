, p AS (SELECT customer_unique_id, min(purchase_date) AS first_day, count(DISTINCT order_id) AS orders
        FROM sales_lines GROUP BY 1)
SELECT CAST(year(first_day) AS INTEGER) AS first_year, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE orders >= 2) AS BIGINT) AS repeat_buyers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM p GROUP BY 1

, ol AS (SELECT DISTINCT order_id, category FROM sales_lines WHERE category <> 'N/A'),
multi AS (SELECT count(*) AS n FROM (SELECT order_id FROM ol GROUP BY 1 HAVING count(*) >= 2))
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS orders,
       count(*) / (SELECT n FROM multi) AS support
FROM ol a JOIN ol b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2

SELECT CAST(coalesce(i.n, 0) AS BIGINT) AS n_lines, CAST(count(*) AS BIGINT) AS orders
FROM (SELECT DISTINCT order_id FROM purchase_orders) o
LEFT JOIN (SELECT order_id, count(*) AS n FROM order_items GROUP BY 1) i ON i.order_id = o.order_id
GROUP BY 1

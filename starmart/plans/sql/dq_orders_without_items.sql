SELECT o.order_status, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE i.order_id IS NULL) AS BIGINT) AS empty_orders
FROM (SELECT DISTINCT order_id, order_status FROM purchase_orders) o
LEFT JOIN (SELECT DISTINCT order_id FROM order_items) i ON i.order_id = o.order_id
GROUP BY o.order_status

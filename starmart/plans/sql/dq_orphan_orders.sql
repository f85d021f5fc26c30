SELECT o.order_id, o.customer_id, o.order_status, CAST(coalesce(n.c, 0) AS BIGINT) AS line_count
FROM (SELECT DISTINCT order_id, customer_id, order_status FROM purchase_orders) o
LEFT JOIN (SELECT order_id, count(*) AS c FROM order_items GROUP BY 1) n ON n.order_id = o.order_id
WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id)

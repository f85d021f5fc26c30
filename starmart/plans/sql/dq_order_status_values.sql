SELECT order_status, CAST(count(*) AS BIGINT) AS rows FROM purchase_orders
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created')
GROUP BY order_status

SELECT 'purchase_orders' AS table_name, CAST((SELECT count(*) FROM purchase_orders) AS BIGINT) AS rows_in,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS BIGINT) AS rows_out,
       CAST((SELECT count(*) FROM purchase_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_orders)) AS BIGINT) AS removed
UNION ALL
SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items))

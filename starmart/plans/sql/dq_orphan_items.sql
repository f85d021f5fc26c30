SELECT 'order' AS reference, i.order_id, i.order_item_id, i.order_id AS missing_id FROM order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT 'product', i.order_id, i.order_item_id, i.product_id FROM order_items i
WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
UNION ALL
SELECT 'seller', i.order_id, i.order_item_id, i.seller_id FROM order_items i
WHERE i.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id)

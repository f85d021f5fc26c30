SELECT 'purchase_orders' AS table_name, order_id AS key_text, CAST(count(*) AS BIGINT) AS occurrences
FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'category_translation', product_category_name, CAST(count(*) AS BIGINT)
FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1
UNION ALL
SELECT 'order_items', order_id || '|' || CAST(order_item_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL
GROUP BY order_id, order_item_id HAVING count(*) > 1

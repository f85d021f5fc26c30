, v AS (
    SELECT 'purchase_orders' AS table_name, 'unique' AS check_name, 'order_id' AS column_names,
           (SELECT count(*) FROM (SELECT order_id FROM purchase_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS violations
    UNION ALL SELECT 'purchase_orders', 'not_null', 'order_id', (SELECT count(*) FROM purchase_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'customers', 'unique', 'customer_id', (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'customers', 'not_null', 'customer_id', (SELECT count(*) FROM customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'sellers', 'unique', 'seller_id', (SELECT count(*) FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'sellers', 'not_null', 'seller_id', (SELECT count(*) FROM sellers WHERE seller_id IS NULL)
    UNION ALL SELECT 'products', 'unique', 'product_id', (SELECT count(*) FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'products', 'not_null', 'product_id', (SELECT count(*) FROM products WHERE product_id IS NULL)
    UNION ALL SELECT 'category_translation', 'unique', 'product_category_name', (SELECT count(*) FROM (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'category_translation', 'not_null', 'product_category_name', (SELECT count(*) FROM category_translation WHERE product_category_name IS NULL)
    UNION ALL SELECT 'order_items', 'unique', 'order_id,order_item_id', (SELECT count(*) FROM (SELECT order_id, order_item_id FROM order_items WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
    UNION ALL SELECT 'order_items', 'not_null', 'order_id,order_item_id', (SELECT count(*) FROM order_items WHERE order_id IS NULL OR order_item_id IS NULL)
    UNION ALL SELECT 'order_items', 'referential', 'order_id', (SELECT count(*) FROM order_items i WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM purchase_orders o WHERE o.order_id = i.order_id))
    UNION ALL SELECT 'order_items', 'referential', 'product_id', (SELECT count(*) FROM order_items i WHERE i.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id))
    UNION ALL SELECT 'order_items', 'referential', 'seller_id', (SELECT count(*) FROM order_items i WHERE i.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id))
    UNION ALL SELECT 'purchase_orders', 'referential', 'customer_id', (SELECT count(*) FROM purchase_orders o WHERE o.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = o.customer_id))
    UNION ALL SELECT 'purchase_orders', 'accepted_values', 'order_status', (SELECT count(*) FROM purchase_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'invoiced', 'processing', 'unavailable', 'approved', 'created'))
)
SELECT table_name, check_name, column_names, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM v

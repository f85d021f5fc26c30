SELECT 'purchase_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) AS BIGINT) AS rows FROM purchase_orders
UNION ALL SELECT 'purchase_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM purchase_orders
UNION ALL SELECT 'order_items', 'order_id', count(*) FILTER (WHERE order_id IS NULL), count(*) FROM order_items
UNION ALL SELECT 'order_items', 'order_item_id', count(*) FILTER (WHERE order_item_id IS NULL), count(*) FROM order_items
UNION ALL SELECT 'order_items', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM order_items
UNION ALL SELECT 'order_items', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL), count(*) FROM order_items
UNION ALL SELECT 'customers', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM customers
UNION ALL SELECT 'customers', 'customer_unique_id', count(*) FILTER (WHERE customer_unique_id IS NULL), count(*) FROM customers
UNION ALL SELECT 'customers', 'customer_zip_code_prefix', count(*) FILTER (WHERE customer_zip_code_prefix IS NULL), count(*) FROM customers
UNION ALL SELECT 'sellers', 'seller_id', count(*) FILTER (WHERE seller_id IS NULL), count(*) FROM sellers
UNION ALL SELECT 'sellers', 'seller_zip_code_prefix', count(*) FILTER (WHERE seller_zip_code_prefix IS NULL), count(*) FROM sellers
UNION ALL SELECT 'products', 'product_id', count(*) FILTER (WHERE product_id IS NULL), count(*) FROM products
UNION ALL SELECT 'products', 'product_category_name', count(*) FILTER (WHERE product_category_name IS NULL), count(*) FROM products
UNION ALL SELECT 'geolocation', 'geolocation_zip_code_prefix', count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL), count(*) FROM geolocation

-- standalone: one row per column of each source, exact statistics
SELECT 'purchase_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(order_id) AS min_text, max(order_id) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(customer_id) AS min_text, max(customer_id) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'order_status' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_status IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT order_status) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(order_status) AS min_text, max(order_status) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM purchase_orders
UNION ALL
SELECT 'purchase_orders' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT order_purchase_timestamp) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(order_purchase_timestamp) AS min_text, max(order_purchase_timestamp) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM purchase_orders
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(order_id) AS min_text, max(order_id) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE order_item_id IS NOT NULL AND isnan(CAST(order_item_id AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT order_item_id) AS BIGINT) AS distinct_values,
       min(CAST(order_item_id AS DOUBLE)) FILTER (WHERE CAST(order_item_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(order_item_id AS DOUBLE))) AS min_num, max(CAST(order_item_id AS DOUBLE)) FILTER (WHERE CAST(order_item_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(order_item_id AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(order_item_id AS DOUBLE)) FILTER (WHERE CAST(order_item_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(order_item_id AS DOUBLE))) AS mean, stddev_samp(CAST(order_item_id AS DOUBLE)) FILTER (WHERE CAST(order_item_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(order_item_id AS DOUBLE))) AS stddev,
       quantile_cont(CAST(order_item_id AS DOUBLE), 0.25) FILTER (WHERE CAST(order_item_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(order_item_id AS DOUBLE))) AS q1,
       quantile_cont(CAST(order_item_id AS DOUBLE), 0.5) FILTER (WHERE CAST(order_item_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(order_item_id AS DOUBLE))) AS median,
       quantile_cont(CAST(order_item_id AS DOUBLE), 0.75) FILTER (WHERE CAST(order_item_id AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(order_item_id AS DOUBLE))) AS q3
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(product_id) AS min_text, max(product_id) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(seller_id) AS min_text, max(seller_id) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE price IS NOT NULL AND isnan(CAST(price AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_values,
       min(CAST(price AS DOUBLE)) FILTER (WHERE CAST(price AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(price AS DOUBLE))) AS min_num, max(CAST(price AS DOUBLE)) FILTER (WHERE CAST(price AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(price AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(price AS DOUBLE)) FILTER (WHERE CAST(price AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(price AS DOUBLE))) AS mean, stddev_samp(CAST(price AS DOUBLE)) FILTER (WHERE CAST(price AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(price AS DOUBLE))) AS stddev,
       quantile_cont(CAST(price AS DOUBLE), 0.25) FILTER (WHERE CAST(price AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(price AS DOUBLE))) AS q1,
       quantile_cont(CAST(price AS DOUBLE), 0.5) FILTER (WHERE CAST(price AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(price AS DOUBLE))) AS median,
       quantile_cont(CAST(price AS DOUBLE), 0.75) FILTER (WHERE CAST(price AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(price AS DOUBLE))) AS q3
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE freight_value IS NOT NULL AND isnan(CAST(freight_value AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT freight_value) AS BIGINT) AS distinct_values,
       min(CAST(freight_value AS DOUBLE)) FILTER (WHERE CAST(freight_value AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(freight_value AS DOUBLE))) AS min_num, max(CAST(freight_value AS DOUBLE)) FILTER (WHERE CAST(freight_value AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(freight_value AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(freight_value AS DOUBLE)) FILTER (WHERE CAST(freight_value AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(freight_value AS DOUBLE))) AS mean, stddev_samp(CAST(freight_value AS DOUBLE)) FILTER (WHERE CAST(freight_value AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(freight_value AS DOUBLE))) AS stddev,
       quantile_cont(CAST(freight_value AS DOUBLE), 0.25) FILTER (WHERE CAST(freight_value AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(freight_value AS DOUBLE))) AS q1,
       quantile_cont(CAST(freight_value AS DOUBLE), 0.5) FILTER (WHERE CAST(freight_value AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(freight_value AS DOUBLE))) AS median,
       quantile_cont(CAST(freight_value AS DOUBLE), 0.75) FILTER (WHERE CAST(freight_value AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(freight_value AS DOUBLE))) AS q3
FROM order_items
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(customer_id) AS min_text, max(customer_id) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_unique_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT customer_unique_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(customer_unique_id) AS min_text, max(customer_unique_id) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND isnan(CAST(customer_zip_code_prefix AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT customer_zip_code_prefix) AS BIGINT) AS distinct_values,
       min(CAST(customer_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(customer_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(customer_zip_code_prefix AS DOUBLE))) AS min_num, max(CAST(customer_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(customer_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(customer_zip_code_prefix AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(customer_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(customer_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(customer_zip_code_prefix AS DOUBLE))) AS mean, stddev_samp(CAST(customer_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(customer_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(customer_zip_code_prefix AS DOUBLE))) AS stddev,
       quantile_cont(CAST(customer_zip_code_prefix AS DOUBLE), 0.25) FILTER (WHERE CAST(customer_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(customer_zip_code_prefix AS DOUBLE))) AS q1,
       quantile_cont(CAST(customer_zip_code_prefix AS DOUBLE), 0.5) FILTER (WHERE CAST(customer_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(customer_zip_code_prefix AS DOUBLE))) AS median,
       quantile_cont(CAST(customer_zip_code_prefix AS DOUBLE), 0.75) FILTER (WHERE CAST(customer_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(customer_zip_code_prefix AS DOUBLE))) AS q3
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_city IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT customer_city) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(customer_city) AS min_text, max(customer_city) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT customer_state) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(customer_state) AS min_text, max(customer_state) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(seller_id) AS min_text, max(seller_id) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NOT NULL AND isnan(CAST(seller_zip_code_prefix AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT seller_zip_code_prefix) AS BIGINT) AS distinct_values,
       min(CAST(seller_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(seller_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(seller_zip_code_prefix AS DOUBLE))) AS min_num, max(CAST(seller_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(seller_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(seller_zip_code_prefix AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(seller_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(seller_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(seller_zip_code_prefix AS DOUBLE))) AS mean, stddev_samp(CAST(seller_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(seller_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(seller_zip_code_prefix AS DOUBLE))) AS stddev,
       quantile_cont(CAST(seller_zip_code_prefix AS DOUBLE), 0.25) FILTER (WHERE CAST(seller_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(seller_zip_code_prefix AS DOUBLE))) AS q1,
       quantile_cont(CAST(seller_zip_code_prefix AS DOUBLE), 0.5) FILTER (WHERE CAST(seller_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(seller_zip_code_prefix AS DOUBLE))) AS median,
       quantile_cont(CAST(seller_zip_code_prefix AS DOUBLE), 0.75) FILTER (WHERE CAST(seller_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(seller_zip_code_prefix AS DOUBLE))) AS q3
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE seller_city IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT seller_city) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(seller_city) AS min_text, max(seller_city) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE seller_state IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT seller_state) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(seller_state) AS min_text, max(seller_state) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT product_id) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(product_id) AS min_text, max(product_id) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT product_category_name) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(product_category_name) AS min_text, max(product_category_name) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE product_name_lenght IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE product_name_lenght IS NOT NULL AND isnan(CAST(product_name_lenght AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT product_name_lenght) AS BIGINT) AS distinct_values,
       min(CAST(product_name_lenght AS DOUBLE)) FILTER (WHERE CAST(product_name_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_name_lenght AS DOUBLE))) AS min_num, max(CAST(product_name_lenght AS DOUBLE)) FILTER (WHERE CAST(product_name_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_name_lenght AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(product_name_lenght AS DOUBLE)) FILTER (WHERE CAST(product_name_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_name_lenght AS DOUBLE))) AS mean, stddev_samp(CAST(product_name_lenght AS DOUBLE)) FILTER (WHERE CAST(product_name_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_name_lenght AS DOUBLE))) AS stddev,
       quantile_cont(CAST(product_name_lenght AS DOUBLE), 0.25) FILTER (WHERE CAST(product_name_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_name_lenght AS DOUBLE))) AS q1,
       quantile_cont(CAST(product_name_lenght AS DOUBLE), 0.5) FILTER (WHERE CAST(product_name_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_name_lenght AS DOUBLE))) AS median,
       quantile_cont(CAST(product_name_lenght AS DOUBLE), 0.75) FILTER (WHERE CAST(product_name_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_name_lenght AS DOUBLE))) AS q3
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE product_description_lenght IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE product_description_lenght IS NOT NULL AND isnan(CAST(product_description_lenght AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT product_description_lenght) AS BIGINT) AS distinct_values,
       min(CAST(product_description_lenght AS DOUBLE)) FILTER (WHERE CAST(product_description_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_description_lenght AS DOUBLE))) AS min_num, max(CAST(product_description_lenght AS DOUBLE)) FILTER (WHERE CAST(product_description_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_description_lenght AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(product_description_lenght AS DOUBLE)) FILTER (WHERE CAST(product_description_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_description_lenght AS DOUBLE))) AS mean, stddev_samp(CAST(product_description_lenght AS DOUBLE)) FILTER (WHERE CAST(product_description_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_description_lenght AS DOUBLE))) AS stddev,
       quantile_cont(CAST(product_description_lenght AS DOUBLE), 0.25) FILTER (WHERE CAST(product_description_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_description_lenght AS DOUBLE))) AS q1,
       quantile_cont(CAST(product_description_lenght AS DOUBLE), 0.5) FILTER (WHERE CAST(product_description_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_description_lenght AS DOUBLE))) AS median,
       quantile_cont(CAST(product_description_lenght AS DOUBLE), 0.75) FILTER (WHERE CAST(product_description_lenght AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_description_lenght AS DOUBLE))) AS q3
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE product_photos_qty IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE product_photos_qty IS NOT NULL AND isnan(CAST(product_photos_qty AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT product_photos_qty) AS BIGINT) AS distinct_values,
       min(CAST(product_photos_qty AS DOUBLE)) FILTER (WHERE CAST(product_photos_qty AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_photos_qty AS DOUBLE))) AS min_num, max(CAST(product_photos_qty AS DOUBLE)) FILTER (WHERE CAST(product_photos_qty AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_photos_qty AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(product_photos_qty AS DOUBLE)) FILTER (WHERE CAST(product_photos_qty AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_photos_qty AS DOUBLE))) AS mean, stddev_samp(CAST(product_photos_qty AS DOUBLE)) FILTER (WHERE CAST(product_photos_qty AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_photos_qty AS DOUBLE))) AS stddev,
       quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.25) FILTER (WHERE CAST(product_photos_qty AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_photos_qty AS DOUBLE))) AS q1,
       quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.5) FILTER (WHERE CAST(product_photos_qty AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_photos_qty AS DOUBLE))) AS median,
       quantile_cont(CAST(product_photos_qty AS DOUBLE), 0.75) FILTER (WHERE CAST(product_photos_qty AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(product_photos_qty AS DOUBLE))) AS q3
FROM products
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT product_category_name) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(product_category_name) AS min_text, max(product_category_name) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE product_category_name_english IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT product_category_name_english) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(product_category_name_english) AS min_text, max(product_category_name_english) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM category_translation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NOT NULL AND isnan(CAST(geolocation_zip_code_prefix AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT geolocation_zip_code_prefix) AS BIGINT) AS distinct_values,
       min(CAST(geolocation_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(geolocation_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_zip_code_prefix AS DOUBLE))) AS min_num, max(CAST(geolocation_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(geolocation_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_zip_code_prefix AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(geolocation_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(geolocation_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_zip_code_prefix AS DOUBLE))) AS mean, stddev_samp(CAST(geolocation_zip_code_prefix AS DOUBLE)) FILTER (WHERE CAST(geolocation_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_zip_code_prefix AS DOUBLE))) AS stddev,
       quantile_cont(CAST(geolocation_zip_code_prefix AS DOUBLE), 0.25) FILTER (WHERE CAST(geolocation_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_zip_code_prefix AS DOUBLE))) AS q1,
       quantile_cont(CAST(geolocation_zip_code_prefix AS DOUBLE), 0.5) FILTER (WHERE CAST(geolocation_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_zip_code_prefix AS DOUBLE))) AS median,
       quantile_cont(CAST(geolocation_zip_code_prefix AS DOUBLE), 0.75) FILTER (WHERE CAST(geolocation_zip_code_prefix AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_zip_code_prefix AS DOUBLE))) AS q3
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE geolocation_lat IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND isnan(CAST(geolocation_lat AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT geolocation_lat) AS BIGINT) AS distinct_values,
       min(CAST(geolocation_lat AS DOUBLE)) FILTER (WHERE CAST(geolocation_lat AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lat AS DOUBLE))) AS min_num, max(CAST(geolocation_lat AS DOUBLE)) FILTER (WHERE CAST(geolocation_lat AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lat AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(geolocation_lat AS DOUBLE)) FILTER (WHERE CAST(geolocation_lat AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lat AS DOUBLE))) AS mean, stddev_samp(CAST(geolocation_lat AS DOUBLE)) FILTER (WHERE CAST(geolocation_lat AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lat AS DOUBLE))) AS stddev,
       quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.25) FILTER (WHERE CAST(geolocation_lat AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lat AS DOUBLE))) AS q1,
       quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.5) FILTER (WHERE CAST(geolocation_lat AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lat AS DOUBLE))) AS median,
       quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.75) FILTER (WHERE CAST(geolocation_lat AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lat AS DOUBLE))) AS q3
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE geolocation_lng IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE geolocation_lng IS NOT NULL AND isnan(CAST(geolocation_lng AS DOUBLE))) AS BIGINT) AS nans,
       CAST(count(DISTINCT geolocation_lng) AS BIGINT) AS distinct_values,
       min(CAST(geolocation_lng AS DOUBLE)) FILTER (WHERE CAST(geolocation_lng AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lng AS DOUBLE))) AS min_num, max(CAST(geolocation_lng AS DOUBLE)) FILTER (WHERE CAST(geolocation_lng AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lng AS DOUBLE))) AS max_num,
       CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text,
       avg(CAST(geolocation_lng AS DOUBLE)) FILTER (WHERE CAST(geolocation_lng AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lng AS DOUBLE))) AS mean, stddev_samp(CAST(geolocation_lng AS DOUBLE)) FILTER (WHERE CAST(geolocation_lng AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lng AS DOUBLE))) AS stddev,
       quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.25) FILTER (WHERE CAST(geolocation_lng AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lng AS DOUBLE))) AS q1,
       quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.5) FILTER (WHERE CAST(geolocation_lng AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lng AS DOUBLE))) AS median,
       quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.75) FILTER (WHERE CAST(geolocation_lng AS DOUBLE) IS NOT NULL AND NOT isnan(CAST(geolocation_lng AS DOUBLE))) AS q3
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE geolocation_city IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT geolocation_city) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(geolocation_city) AS min_text, max(geolocation_city) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE geolocation_state IS NULL) AS BIGINT) AS nulls, CAST(0 AS BIGINT) AS nans,
       CAST(count(DISTINCT geolocation_state) AS BIGINT) AS distinct_values,
       CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num,
       min(geolocation_state) AS min_text, max(geolocation_state) AS max_text,
       CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev,
       CAST(NULL AS DOUBLE) AS q1, CAST(NULL AS DOUBLE) AS median, CAST(NULL AS DOUBLE) AS q3
FROM geolocation

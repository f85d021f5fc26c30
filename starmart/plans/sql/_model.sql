-- The star model over the seven raw sources, written as plain SQL that DuckDB runs.
-- Each report's reference query is this prelude followed by its own SELECT; it restates what
-- the Spark jobs compute, independently of how they compute it.
WITH
parsed_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp,
           CASE WHEN regexp_full_match(order_purchase_timestamp,
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)
           END AS purchase_ts
    FROM (SELECT DISTINCT * FROM purchase_orders)
),
dim_geo AS (
    SELECT zip_prefix, latitude, longitude,
           CAST(row_number() OVER (ORDER BY zip_prefix NULLS FIRST) AS BIGINT) AS geo_key
    FROM (SELECT geolocation_zip_code_prefix AS zip_prefix,
                 avg(CAST(geolocation_lat AS DOUBLE)) AS latitude,
                 avg(CAST(geolocation_lng AS DOUBLE)) AS longitude
          FROM geolocation GROUP BY 1)
),
customer_geo AS (
    SELECT c.customer_id, c.customer_unique_id, c.customer_city AS city, c.customer_state AS state,
           c.customer_zip_code_prefix AS zip, g.geo_key
    FROM customers c LEFT JOIN dim_geo g ON c.customer_zip_code_prefix = g.zip_prefix
),
dim_customer AS (
    SELECT customer_unique_id, city, state, geo_key,
           CAST(row_number() OVER (ORDER BY customer_unique_id NULLS FIRST, city NULLS FIRST,
                                            state NULLS FIRST, geo_key NULLS FIRST) AS BIGINT) AS customer_key
    FROM (SELECT DISTINCT customer_unique_id, city, state, geo_key FROM customer_geo)
),
seller_geo AS (
    SELECT s.seller_id, s.seller_city AS city, s.seller_state AS state,
           s.seller_zip_code_prefix AS zip, g.geo_key
    FROM sellers s LEFT JOIN dim_geo g ON s.seller_zip_code_prefix = g.zip_prefix
),
dim_seller AS (
    SELECT seller_id, city, state, geo_key,
           CAST(row_number() OVER (ORDER BY seller_id NULLS FIRST, city NULLS FIRST,
                                            state NULLS FIRST, geo_key NULLS FIRST) AS BIGINT) AS seller_key
    FROM (SELECT DISTINCT seller_id, city, state, geo_key FROM seller_geo)
),
category_label_map AS (
    SELECT product_category_name, english_name,
           CASE WHEN english_name IS NULL OR english_name = '' THEN 'N/A'
                ELSE array_to_string(list_transform(
                         regexp_extract_all(replace(english_name, '_', ' '), '\p{L}+|\P{L}+'),
                         lambda x: CASE WHEN x[1] = 'ß' THEN 'Ss' || lower(x[2:])
                                   WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:])
                                   ELSE x END), '')
           END AS label
    FROM (SELECT DISTINCT product_category_name, product_category_name_english AS english_name
          FROM category_translation)
),
product_labels AS (
    SELECT DISTINCT p.product_id, coalesce(l.label, 'N/A') AS category
    FROM products p
    LEFT JOIN (SELECT DISTINCT product_category_name, label FROM category_label_map) l
           ON p.product_category_name = l.product_category_name
),
dim_product AS (
    SELECT product_id, category,
           CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, category NULLS FIRST) AS BIGINT) AS product_key
    FROM product_labels
),
dim_date AS (
    SELECT calendar_date,
           CAST(year(calendar_date) AS INTEGER) AS year,
           CAST(month(calendar_date) AS INTEGER) AS month,
           CAST(day(calendar_date) AS INTEGER) AS day,
           CAST(quarter(calendar_date) AS INTEGER) AS quarter,
           CAST(row_number() OVER (ORDER BY calendar_date) AS BIGINT) AS date_key
    FROM (SELECT DISTINCT CAST(purchase_ts AS DATE) AS calendar_date
          FROM parsed_orders WHERE purchase_ts IS NOT NULL)
),
sales_lines AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price,
           i.freight_value AS freight,
           CAST(i.price AS DECIMAL(18, 2)) + CAST(i.freight_value AS DECIMAL(18, 2)) AS line_revenue,
           o.order_status, o.purchase_ts, CAST(o.purchase_ts AS DATE) AS purchase_date,
           cg.customer_id, cg.customer_unique_id, cg.city AS customer_city, cg.state AS customer_state,
           cg.zip AS customer_zip, cg.geo_key AS customer_geo_key,
           pl.category,
           sg.city AS seller_city, sg.state AS seller_state, sg.zip AS seller_zip,
           sg.geo_key AS seller_geo_key
    FROM order_items i
    JOIN parsed_orders o ON i.order_id = o.order_id AND o.purchase_ts IS NOT NULL
    JOIN customer_geo cg ON o.customer_id = cg.customer_id
    JOIN (SELECT product_id, min(category) AS category FROM product_labels GROUP BY product_id) pl
         ON i.product_id = pl.product_id
    JOIN seller_geo sg ON i.seller_id = sg.seller_id
    WHERE i.price IS NOT NULL AND NOT isnan(i.price)
      AND i.freight_value IS NOT NULL AND NOT isnan(i.freight_value)
),
fact_sales AS (
    SELECT pk.product_key, dc.customer_key, ds.seller_key, dd.date_key,
           l.order_id, l.price, l.freight
    FROM sales_lines l
    JOIN dim_customer dc
      ON l.customer_unique_id IS NOT DISTINCT FROM dc.customer_unique_id
     AND l.customer_city IS NOT DISTINCT FROM dc.city
     AND l.customer_state IS NOT DISTINCT FROM dc.state
     AND l.customer_geo_key IS NOT DISTINCT FROM dc.geo_key
    JOIN (SELECT product_id, min(product_key) AS product_key FROM dim_product GROUP BY product_id) pk
      ON l.product_id = pk.product_id
    JOIN dim_seller ds
      ON l.seller_id = ds.seller_id
     AND l.seller_city IS NOT DISTINCT FROM ds.city
     AND l.seller_state IS NOT DISTINCT FROM ds.state
     AND l.seller_geo_key IS NOT DISTINCT FROM ds.geo_key
    JOIN dim_date dd ON l.purchase_date = dd.calendar_date
)

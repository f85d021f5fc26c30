, placed AS (
    SELECT o.order_id, o.purchase_ts, c.customer_unique_id, c.customer_zip_code_prefix AS zip_prefix,
           c.customer_city AS city, c.customer_state AS state
    FROM parsed_orders o JOIN customers c USING (customer_id) WHERE o.purchase_ts IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN lag(order_id) OVER w IS NULL OR lag(zip_prefix) OVER w IS DISTINCT FROM zip_prefix
                     OR lag(city) OVER w IS DISTINCT FROM city OR lag(state) OVER w IS DISTINCT FROM state
                   THEN 1 ELSE 0 END AS changed
    FROM placed WINDOW w AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id)
),
versioned AS (
    SELECT *, CAST(sum(changed) OVER (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id) AS INTEGER) AS version
    FROM marked
),
periods AS (
    SELECT customer_unique_id, version, zip_prefix, city, state, min(purchase_ts) AS valid_from, count(*) AS orders
    FROM versioned GROUP BY ALL
)
SELECT customer_unique_id, version, zip_prefix, city, state, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current, orders
FROM periods WINDOW w AS (PARTITION BY customer_unique_id ORDER BY version)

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
),
delivered AS (
    SELECT v.*, t.delivered_at FROM versioned v
    JOIN (SELECT order_id, CASE WHEN regexp_full_match(delivered_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                THEN CAST(try_strptime(delivered_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS delivered_at
          FROM order_tracking) t USING (order_id)
    WHERE t.delivered_at IS NOT NULL
),
matched AS (
    SELECT d.order_id, max(p.version) AS delivery_version
    FROM delivered d JOIN periods p ON p.customer_unique_id = d.customer_unique_id AND p.valid_from <= d.delivered_at
    GROUP BY d.order_id
)
SELECT d.order_id, d.customer_unique_id, d.delivered_at, d.version AS sale_version, m.delivery_version,
       CASE WHEN m.delivery_version IS NOT NULL
            THEN p.zip_prefix IS DISTINCT FROM d.zip_prefix OR p.city IS DISTINCT FROM d.city OR p.state IS DISTINCT FROM d.state
       END AS moved
FROM delivered d LEFT JOIN matched m USING (order_id)
LEFT JOIN periods p ON p.customer_unique_id = d.customer_unique_id AND p.version = m.delivery_version

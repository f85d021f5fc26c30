, loaded AS (
    SELECT o.order_id, o.customer_id, strftime(t.exported, '%Y-%m') AS load_month
    FROM (SELECT DISTINCT order_id, customer_id FROM purchase_orders) o
    JOIN (SELECT order_id, CASE WHEN regexp_full_match(exported_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                THEN try_strptime(exported_at, '%Y-%m-%d %H:%M:%S') END AS exported
          FROM order_tracking) t USING (order_id)
    WHERE t.exported IS NOT NULL
),
added AS (
    SELECT min(load_month) AS load_month, 'dim_customer' AS table_name
    FROM loaded JOIN customer_geo USING (customer_id) GROUP BY customer_unique_id, city, state, geo_key
    UNION ALL
    SELECT min(load_month), 'dim_date'
    FROM loaded JOIN parsed_orders USING (order_id) WHERE purchase_ts IS NOT NULL GROUP BY CAST(purchase_ts AS DATE)
    UNION ALL
    SELECT load_month, 'fact_sales' FROM loaded JOIN sales_lines USING (order_id)
),
per_load AS (
    SELECT m.load_month, n.table_name, count(a.load_month) AS rows_added
    FROM (SELECT DISTINCT load_month FROM loaded) m
    CROSS JOIN (VALUES ('dim_customer'), ('dim_date'), ('fact_sales')) n(table_name)
    LEFT JOIN added a ON a.load_month = m.load_month AND a.table_name = n.table_name
    GROUP BY ALL
)
SELECT load_month, table_name, rows_added,
       CAST(sum(rows_added) OVER (PARTITION BY table_name ORDER BY load_month) AS BIGINT) AS rows_total
FROM per_load

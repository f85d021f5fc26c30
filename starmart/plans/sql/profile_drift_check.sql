, sl AS (
    SELECT i.*, year(o.purchase_ts) AS y FROM order_items i
    JOIN parsed_orders o ON o.order_id = i.order_id AND year(o.purchase_ts) IN (2017, 2018)
), m AS (
    SELECT y, 'order_id' AS column_name, count(*) AS n, count(*) FILTER (WHERE order_id IS NULL) AS nulls, NULL::DOUBLE AS mean FROM sl GROUP BY y
    UNION ALL SELECT y, 'order_item_id', count(*), count(*) FILTER (WHERE order_item_id IS NULL), avg(order_item_id) FROM sl GROUP BY y
    UNION ALL SELECT y, 'product_id', count(*), count(*) FILTER (WHERE product_id IS NULL), NULL FROM sl GROUP BY y
    UNION ALL SELECT y, 'seller_id', count(*), count(*) FILTER (WHERE seller_id IS NULL), NULL FROM sl GROUP BY y
    UNION ALL SELECT y, 'price', count(*), count(*) FILTER (WHERE price IS NULL), avg(price) FILTER (WHERE NOT isnan(price)) FROM sl GROUP BY y
    UNION ALL SELECT y, 'freight_value', count(*), count(*) FILTER (WHERE freight_value IS NULL), avg(freight_value) FILTER (WHERE NOT isnan(freight_value)) FROM sl GROUP BY y
), p AS (
    SELECT b.column_name, b.n AS bn, c.n AS cn, b.nulls / b.n AS bnr, c.nulls / c.n AS cnr, b.mean AS bm, c.mean AS cm
    FROM m b JOIN m c ON b.column_name = c.column_name AND b.y = 2017 AND c.y = 2018
)
SELECT column_name, 'row_count' AS metric, CAST(bn AS DOUBLE) AS baseline, CAST(cn AS DOUBLE) AS current,
       abs(cn - bn) / bn > 0.5 AS flagged FROM p
UNION ALL SELECT column_name, 'null_rate', bnr, cnr, abs(cnr - bnr) > 0.01 FROM p
UNION ALL SELECT column_name, 'mean', bm, cm, abs(cm - bm) / abs(bm) > 0.1 FROM p
WHERE column_name IN ('order_item_id', 'price', 'freight_value')

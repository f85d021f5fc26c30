SELECT order_status,
       CAST(row_number() OVER (ORDER BY order_status NULLS FIRST) AS BIGINT) AS status_key,
       order_count
FROM (SELECT order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
      FROM purchase_orders GROUP BY order_status)

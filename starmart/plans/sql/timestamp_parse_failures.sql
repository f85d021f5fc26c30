SELECT order_id, order_purchase_timestamp AS raw_text,
       CASE WHEN order_purchase_timestamp IS NULL THEN 'null'
            WHEN order_purchase_timestamp = '' THEN 'empty' ELSE 'invalid' END AS kind
FROM parsed_orders WHERE purchase_ts IS NULL

SELECT order_id, customer_id, order_status, purchase_ts,
       CASE WHEN purchase_ts IS NULL THEN 'bad_timestamp'
            WHEN order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'canceled', 'invoiced',
                 'processing', 'unavailable', 'approved', 'created') THEN 'bad_status' END AS reason
FROM parsed_orders

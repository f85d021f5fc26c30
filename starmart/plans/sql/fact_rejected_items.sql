, o AS (
    SELECT p.order_id, p.purchase_ts IS NOT NULL AS ts_ok,
           EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = p.customer_id) AS has_customer
    FROM parsed_orders p
), r AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
           CASE WHEN o.order_id IS NULL THEN 'no_order'
                WHEN NOT o.has_customer THEN 'no_customer'
                WHEN NOT o.ts_ok THEN 'bad_timestamp'
                WHEN NOT EXISTS (SELECT 1 FROM products x WHERE x.product_id = i.product_id) THEN 'no_product'
                WHEN NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = i.seller_id) THEN 'no_seller'
                WHEN i.price IS NULL OR isnan(i.price) THEN 'no_price'
                WHEN i.freight_value IS NULL OR isnan(i.freight_value) THEN 'no_freight' END AS reason
    FROM order_items i LEFT JOIN o ON o.order_id = i.order_id
)
SELECT * FROM r WHERE reason IS NOT NULL

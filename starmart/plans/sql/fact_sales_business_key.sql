SELECT dp.product_key, dc.customer_key, ds.seller_key, dd.date_key, l.order_id, l.price, l.freight
FROM sales_lines l
JOIN dim_customer dc ON l.customer_unique_id IS NOT DISTINCT FROM dc.customer_unique_id
JOIN dim_product dp ON l.product_id = dp.product_id
JOIN dim_seller ds ON l.seller_id = ds.seller_id
JOIN dim_date dd ON l.purchase_date = dd.calendar_date

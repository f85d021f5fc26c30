SELECT upper(trim(l.seller_state)) AS seller_state, upper(trim(l.customer_state)) AS customer_state,
       CAST(count(*) AS BIGINT) AS lines,
       avg(2 * 6371 * asin(sqrt(pow(sin(radians(c.latitude - s.latitude) / 2), 2)
           + cos(radians(s.latitude)) * cos(radians(c.latitude)) * pow(sin(radians(c.longitude - s.longitude) / 2), 2)))) AS avg_km,
       avg(l.freight) AS avg_freight
FROM sales_lines l
JOIN dim_geo c ON l.customer_zip = c.zip_prefix
JOIN dim_geo s ON l.seller_zip = s.zip_prefix
GROUP BY 1, 2

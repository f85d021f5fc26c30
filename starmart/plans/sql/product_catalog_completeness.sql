SELECT pl.category, CAST(count(DISTINCT p.product_id) AS BIGINT) AS products,
       CAST(count(*) FILTER (WHERE p.product_description_lenght IS NULL) AS BIGINT) AS missing_description,
       avg(p.product_photos_qty) AS mean_photos, avg(p.product_description_lenght) AS mean_description,
       CAST(coalesce(sum(i.n), 0) AS BIGINT) AS lines
FROM products p JOIN product_labels pl ON pl.product_id = p.product_id
LEFT JOIN (SELECT product_id, count(*) AS n FROM order_items GROUP BY 1) i ON i.product_id = p.product_id
GROUP BY pl.category

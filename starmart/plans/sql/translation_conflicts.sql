SELECT t.product_category_name, list_sort(list(DISTINCT t.product_category_name_english)) AS english_names,
       CAST(coalesce(max(p.n), 0) AS BIGINT) AS products
FROM category_translation t
LEFT JOIN (SELECT product_category_name, count(*) AS n FROM products GROUP BY 1) p
       ON p.product_category_name = t.product_category_name
GROUP BY t.product_category_name
HAVING count(DISTINCT t.product_category_name_english) >= 2

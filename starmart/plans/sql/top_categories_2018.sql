SELECT CAST(d.year AS INTEGER) AS year, p.category,
       CAST(sum(CAST(f.price AS DECIMAL(18, 2)) + CAST(f.freight AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM fact_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_date d ON f.date_key = d.date_key
WHERE d.year = 2018 AND p.category <> 'N/A'
GROUP BY d.year, p.category
ORDER BY sum(CAST(f.price AS DECIMAL(18, 2)) + CAST(f.freight AS DECIMAL(18, 2))) DESC, p.category
LIMIT 10

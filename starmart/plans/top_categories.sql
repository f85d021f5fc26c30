-- Ten category labels with the highest revenue (price + freight, exact to the cent) among the
-- lines purchased in one year; 'N/A' is left out and ties go to the smaller label.
SELECT d.year AS year,
       p.category AS category,
       CAST(SUM(CAST(f.price AS DECIMAL(18, 2)) + CAST(f.freight AS DECIMAL(18, 2))) AS DOUBLE) AS revenue
FROM fact_sales f
JOIN dim_product p ON f.product_key = p.product_key
JOIN dim_date d ON f.date_key = d.date_key
WHERE d.year = :year AND p.category IS NOT NULL AND p.category <> :missing
GROUP BY d.year, p.category
ORDER BY SUM(CAST(f.price AS DECIMAL(18, 2)) + CAST(f.freight AS DECIMAL(18, 2))) DESC, category ASC
LIMIT :k

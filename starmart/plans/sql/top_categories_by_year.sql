SELECT year, rank, category, revenue FROM (
    SELECT CAST(year(purchase_date) AS INTEGER) AS year, category,
           CAST(sum(line_revenue) AS DOUBLE) AS revenue,
           CAST(row_number() OVER (PARTITION BY year(purchase_date)
                                   ORDER BY sum(line_revenue) DESC, category) AS INTEGER) AS rank
    FROM sales_lines WHERE category <> 'N/A' GROUP BY year(purchase_date), category
) WHERE rank <= 10

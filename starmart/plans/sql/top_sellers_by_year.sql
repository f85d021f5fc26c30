SELECT year, rank, seller_id, lines, revenue FROM (
    SELECT CAST(year(purchase_date) AS INTEGER) AS year, seller_id,
           CAST(count(*) AS BIGINT) AS lines, CAST(sum(line_revenue) AS DOUBLE) AS revenue,
           CAST(row_number() OVER (PARTITION BY year(purchase_date)
                                   ORDER BY sum(line_revenue) DESC, seller_id) AS INTEGER) AS rank
    FROM sales_lines GROUP BY year(purchase_date), seller_id
) WHERE rank <= 10

SELECT category, rank, product_id, lines, revenue FROM (
    SELECT category, product_id, CAST(count(*) AS BIGINT) AS lines,
           CAST(sum(line_revenue) AS DOUBLE) AS revenue,
           CAST(row_number() OVER (PARTITION BY category ORDER BY sum(line_revenue) DESC, product_id) AS INTEGER) AS rank
    FROM sales_lines GROUP BY category, product_id
) WHERE rank <= 3

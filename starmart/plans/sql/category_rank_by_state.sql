SELECT state, rank, category, revenue FROM (
    SELECT state, category, CAST(rev AS DOUBLE) AS revenue,
           CAST(row_number() OVER (PARTITION BY state ORDER BY rev DESC, category) AS INTEGER) AS rank
    FROM (SELECT upper(trim(customer_state)) AS state, category, sum(line_revenue) AS rev
          FROM sales_lines WHERE category <> 'N/A' GROUP BY 1, 2)
) WHERE rank <= 5

, f AS (SELECT customer_unique_id, min(purchase_date) AS first_day FROM sales_lines GROUP BY 1),
t AS (SELECT l.*, l.purchase_date = f.first_day AS is_new FROM sales_lines l JOIN f USING (customer_unique_id))
SELECT strftime(purchase_date, '%Y-%m') AS year_month,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE is_new), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE NOT is_new), 0) AS DOUBLE) AS returning_revenue,
       CAST(count(DISTINCT customer_unique_id) FILTER (WHERE is_new) AS BIGINT) AS new_buyers,
       CAST(count(DISTINCT customer_unique_id) FILTER (WHERE NOT is_new) AS BIGINT) AS returning_buyers
FROM t GROUP BY 1

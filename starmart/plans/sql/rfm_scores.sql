, p AS (
    SELECT customer_unique_id,
           CAST(date_diff('day', max(purchase_date), (SELECT max(purchase_date) FROM sales_lines)) AS INTEGER) AS recency_days,
           CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
           sum(line_revenue) AS m
    FROM sales_lines GROUP BY 1
)
SELECT customer_unique_id, recency_days, frequency, CAST(m AS DOUBLE) AS monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY m, customer_unique_id) AS INTEGER) AS m_score
FROM p

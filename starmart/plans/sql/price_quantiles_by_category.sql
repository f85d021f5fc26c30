SELECT category, CAST(count(*) AS BIGINT) AS lines, min(price) AS min_price,
       quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
       quantile_cont(price, 0.75) AS q3, quantile_cont(price, 0.9) AS p90, max(price) AS max_price
FROM sales_lines GROUP BY category

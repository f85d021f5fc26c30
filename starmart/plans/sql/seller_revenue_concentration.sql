, ps AS (
    SELECT CAST(year(purchase_date) AS INTEGER) AS year, seller_id, sum(line_revenue) AS rev
    FROM sales_lines GROUP BY 1, 2
), ranked AS (
    SELECT year, rev, row_number() OVER (PARTITION BY year ORDER BY rev DESC, seller_id) AS pos,
           count(*) OVER (PARTITION BY year) AS n
    FROM ps
)
SELECT year, CAST(max(n) AS BIGINT) AS sellers, CAST(sum(rev) AS DOUBLE) AS revenue,
       CAST(sum(rev) FILTER (WHERE pos = 1) AS DOUBLE) / CAST(sum(rev) AS DOUBLE) AS leader_share,
       CAST(sum(rev) FILTER (WHERE pos <= 10) AS DOUBLE) / CAST(sum(rev) AS DOUBLE) AS ten_leaders_share,
       CAST(sum(rev) FILTER (WHERE pos <= ceil(n / 100)) AS DOUBLE) / CAST(sum(rev) AS DOUBLE) AS leading_pct_share
FROM ranked GROUP BY year

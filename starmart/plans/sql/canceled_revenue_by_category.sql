SELECT category, CAST(sum(line_revenue) AS DOUBLE) AS revenue,
       CAST(coalesce(sum(line_revenue) FILTER (WHERE lower(trim(order_status)) IN ('canceled', 'unavailable')), 0) AS DOUBLE) AS lost_revenue,
       CASE WHEN sum(line_revenue) <> 0 THEN
            CAST(coalesce(sum(line_revenue) FILTER (WHERE lower(trim(order_status)) IN ('canceled', 'unavailable')), 0) AS DOUBLE)
            / CAST(sum(line_revenue) AS DOUBLE) END AS lost_share
FROM sales_lines GROUP BY category

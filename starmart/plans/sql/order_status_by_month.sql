, po AS (SELECT strftime(purchase_ts, '%Y-%m') AS ym, coalesce(lower(trim(order_status)), 'unknown') AS status
         FROM parsed_orders WHERE purchase_ts IS NOT NULL)
SELECT ym AS year_month, status, CAST(count(*) AS BIGINT) AS orders,
       count(*) / sum(count(*)) OVER (PARTITION BY ym) AS month_share
FROM po GROUP BY 1, 2

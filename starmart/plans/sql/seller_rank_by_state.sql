SELECT seller_id, state, CAST(rev AS DOUBLE) AS revenue,
       CAST(row_number() OVER (PARTITION BY state ORDER BY rev DESC, seller_id) AS INTEGER) AS rank,
       CAST(rev AS DOUBLE) / CAST(sum(rev) OVER (PARTITION BY state) AS DOUBLE) AS state_share
FROM (SELECT seller_id, upper(trim(seller_state)) AS state, sum(line_revenue) AS rev
      FROM sales_lines GROUP BY 1, 2)

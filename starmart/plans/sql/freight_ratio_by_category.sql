SELECT category, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS price_total,
       CAST(sum(CAST(freight AS DECIMAL(18, 2))) AS DOUBLE) AS freight_total,
       CASE WHEN sum(CAST(price AS DECIMAL(18, 2))) <> 0
            THEN CAST(sum(CAST(freight AS DECIMAL(18, 2))) AS DOUBLE) / CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) END AS freight_ratio,
       CAST(count(*) FILTER (WHERE freight = 0) AS BIGINT) AS free_freight_lines
FROM sales_lines GROUP BY category

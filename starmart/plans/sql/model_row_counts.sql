SELECT t.table_name, t.row_count,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_customer WHERE geo_key IS NULL) AS customers_without_geo,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_product WHERE category = 'N/A') AS products_na
FROM (SELECT 'dim_geo' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_geo
      UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
      UNION ALL SELECT 'dim_product', count(*) FROM dim_product
      UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
      UNION ALL SELECT 'dim_date', count(*) FROM dim_date
      UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales) t

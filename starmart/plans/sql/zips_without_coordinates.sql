, used AS (
    SELECT zip, sum(c) AS c, sum(s) AS s
    FROM (SELECT customer_zip_code_prefix AS zip, 1 AS c, 0 AS s FROM customers
          UNION ALL SELECT seller_zip_code_prefix, 0, 1 FROM sellers)
    WHERE zip IS NOT NULL GROUP BY zip
)
SELECT zip AS zip_prefix, CAST(c AS BIGINT) AS customer_rows, CAST(s AS BIGINT) AS seller_rows
FROM used u
WHERE NOT EXISTS (SELECT 1 FROM geolocation g WHERE g.geolocation_zip_code_prefix = u.zip
                  AND g.geolocation_lat IS NOT NULL AND g.geolocation_lng IS NOT NULL)

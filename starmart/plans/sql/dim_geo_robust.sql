SELECT p.zip_prefix, CAST(coalesce(g.points, 0) AS BIGINT) AS points, g.latitude, g.longitude,
       CAST(row_number() OVER (ORDER BY p.zip_prefix NULLS FIRST) AS BIGINT) AS geo_key
FROM (SELECT DISTINCT geolocation_zip_code_prefix AS zip_prefix FROM geolocation) p
LEFT JOIN (
    SELECT geolocation_zip_code_prefix AS zip_prefix, count(*) AS points,
           quantile_cont(CAST(geolocation_lat AS DOUBLE), 0.5) AS latitude,
           quantile_cont(CAST(geolocation_lng AS DOUBLE), 0.5) AS longitude
    FROM (SELECT DISTINCT * FROM geolocation
          WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
            AND geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34)
    GROUP BY 1
) g ON p.zip_prefix IS NOT DISTINCT FROM g.zip_prefix

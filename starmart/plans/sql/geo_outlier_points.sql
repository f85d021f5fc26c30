SELECT zip_prefix, rows, missing, outside FROM (
    SELECT geolocation_zip_code_prefix AS zip_prefix, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(*) FILTER (WHERE geolocation_lat IS NULL OR geolocation_lng IS NULL) AS BIGINT) AS missing,
           CAST(count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
                 AND NOT (geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34)) AS BIGINT) AS outside
    FROM geolocation GROUP BY 1
) WHERE missing + outside > 0

, t AS (SELECT upper(trim(customer_state)) AS st, customer_city AS city FROM customers
        UNION ALL SELECT upper(trim(seller_state)), seller_city FROM sellers
        UNION ALL SELECT upper(trim(geolocation_state)), geolocation_city FROM geolocation),
n AS (SELECT st, city, lower(strip_accents(trim(regexp_replace(city, '\s+', ' ', 'g')))) AS cn FROM t)
SELECT st AS state, cn AS city_normal, list_sort(list(DISTINCT city)) AS spellings, CAST(count(*) AS BIGINT) AS rows
FROM n GROUP BY 1, 2 HAVING count(DISTINCT city) >= 2

, days AS (SELECT DISTINCT CAST(purchase_ts AS DATE) AS d FROM parsed_orders WHERE purchase_ts IS NOT NULL),
nx AS (SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM days)
SELECT CAST(d + CAST(i AS INTEGER) AS DATE) AS missing_date, CAST(nd - d - 1 AS INTEGER) AS gap_length
FROM (SELECT d, nd, unnest(range(1, nd - d)) AS i FROM nx WHERE nd - d > 1)

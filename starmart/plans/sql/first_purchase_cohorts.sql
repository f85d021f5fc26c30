, act AS (SELECT DISTINCT customer_unique_id, date_trunc('month', purchase_date) AS m FROM sales_lines),
coh AS (SELECT customer_unique_id, min(m) AS cm FROM act GROUP BY 1),
sizes AS (SELECT cm, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT strftime(coh.cm, '%Y-%m') AS cohort,
       CAST(date_diff('month', coh.cm, act.m) AS INTEGER) AS months_since,
       CAST(count(*) AS BIGINT) AS buyers, CAST(max(sizes.cohort_size) AS BIGINT) AS cohort_size
FROM act JOIN coh USING (customer_unique_id) JOIN sizes ON sizes.cm = coh.cm
GROUP BY coh.cm, act.m

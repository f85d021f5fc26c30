SELECT customer_unique_id, CAST(count(*) AS BIGINT) AS addresses, CAST(sum(n) AS BIGINT) AS customer_rows
FROM (SELECT customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, count(*) AS n
      FROM customers GROUP BY 1, 2, 3, 4)
GROUP BY customer_unique_id HAVING count(*) >= 2

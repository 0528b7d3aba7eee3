-- Matched, unmatched and fanned-out sales lines per dimension.
WITH __SILVER__, __GOLD__
SELECT 'customer' AS dimension, count(customer_key) AS matched, count(*) - count(customer_key) AS unmatched,
  (SELECT count(*) FROM s_sales WHERE sls_cust_id IN (
     SELECT customer_id FROM g_cust GROUP BY customer_id HAVING count(*) > 1)) AS fanned
FROM g_fact
UNION ALL
SELECT 'product', count(product_key), count(*) - count(product_key),
  (SELECT count(*) FROM s_sales WHERE sls_prd_key IN (
     SELECT product_number FROM g_prd GROUP BY product_number HAVING count(*) > 1))
FROM g_fact

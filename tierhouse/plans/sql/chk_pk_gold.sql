-- Repeated dimension surrogate keys.
WITH __SILVER__, __GOLD__
SELECT 'dim_customers' AS table_name, customer_key AS key_value, count(*) AS rows FROM g_cust
GROUP BY customer_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_key, count(*) FROM g_prd GROUP BY product_key HAVING count(*) > 1

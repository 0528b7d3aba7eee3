-- Repeated dimension natural keys.
WITH __SILVER__, __GOLD__
SELECT 'dim_customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS rows FROM g_cust
GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_products', product_number, count(*) FROM g_prd GROUP BY product_number HAVING count(*) > 1

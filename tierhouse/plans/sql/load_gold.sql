-- Rows read, written and connected of each gold table.
WITH __SILVER__,
__GOLD__
SELECT 'dim_customers' AS table_name, (SELECT count(*) FROM s_cust) AS rows_read, count(*) AS rows_written,
  count(*) FILTER (customer_key IN (SELECT customer_key FROM g_fact WHERE customer_key IS NOT NULL)) AS connected_rows
FROM g_cust
UNION ALL
SELECT 'dim_products', (SELECT count(*) FROM s_prd), count(*),
  count(*) FILTER (product_key IN (SELECT product_key FROM g_fact WHERE product_key IS NOT NULL)) FROM g_prd
UNION ALL
SELECT 'fact_sales', (SELECT count(*) FROM s_sales), count(*), count(*) FILTER (customer_key IS NOT NULL AND product_key IS NOT NULL) FROM g_fact

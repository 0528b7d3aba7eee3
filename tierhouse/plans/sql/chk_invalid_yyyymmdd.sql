-- Raw integer sales dates that cannot be plausible yyyymmdd dates.
WITH cells AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
)
SELECT column_name, value, count(*) AS rows FROM cells
WHERE value <= 0 OR length(CAST(value AS VARCHAR)) != 8 OR value > 20500101 OR value < 19000101
GROUP BY column_name, value

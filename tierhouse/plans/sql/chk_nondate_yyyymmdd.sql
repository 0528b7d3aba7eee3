-- Per date column, 8-digit raw values that are no calendar date.
WITH cells AS (
  SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
  UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
)
SELECT column_name,
  count(*) FILTER (WHERE value > 0 AND length(CAST(value AS VARCHAR)) = 8
                   AND try_strptime(CAST(value AS VARCHAR), '%Y%m%d') IS NULL) AS cells
FROM cells GROUP BY column_name

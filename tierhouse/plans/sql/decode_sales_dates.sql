-- Raw yyyymmdd values over the three sales dates, decoded, with cell counts.
WITH cells AS (
  SELECT sls_order_dt AS raw FROM crm_sales_details
  UNION ALL SELECT sls_ship_dt FROM crm_sales_details
  UNION ALL SELECT sls_due_dt FROM crm_sales_details
)
SELECT raw,
  CASE WHEN raw > 0 AND length(CAST(raw AS VARCHAR)) = 8
       THEN CAST(try_strptime(CAST(raw AS VARCHAR), '%Y%m%d') AS DATE) END AS decoded,
  count(*) AS rows
FROM cells GROUP BY raw

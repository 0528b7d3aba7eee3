-- Every silver table of one run carries the single run timestamp.
WITH __SILVER__,
stamps AS (
  SELECT 'crm_cust_info' AS table_name, dwh_create_date FROM s_cust
  UNION ALL SELECT 'crm_prd_info', dwh_create_date FROM s_prd
  UNION ALL SELECT 'crm_sales_details', dwh_create_date FROM s_sales
  UNION ALL SELECT 'erp_cust_az12', dwh_create_date FROM s_az
  UNION ALL SELECT 'erp_loc_a101', dwh_create_date FROM s_loc
  UNION ALL SELECT 'erp_px_cat_g1v2', dwh_create_date FROM s_cat
)
SELECT table_name, count(DISTINCT coalesce(CAST(dwh_create_date AS VARCHAR), '<null>')) AS stamps,
  max(dwh_create_date) AS stamp
FROM stamps GROUP BY table_name

-- Distinct values of code and category columns with counts, raw and clean.
WITH __SILVER__,
cells AS (
  SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
  UNION ALL SELECT 'bronze', 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'bronze', 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'bronze', 'erp_loc_a101', 'cid', cid FROM erp_loc_a101
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
  UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM s_cust
  UNION ALL SELECT 'silver', 'crm_prd_info', 'prd_line', prd_line FROM s_prd
  UNION ALL SELECT 'silver', 'erp_cust_az12', 'gen', gen FROM s_az
  UNION ALL SELECT 'silver', 'erp_loc_a101', 'cntry', cntry FROM s_loc
  UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM s_cat
)
SELECT layer, table_name, column_name, value, count(*) AS rows FROM cells
GROUP BY layer, table_name, column_name, value

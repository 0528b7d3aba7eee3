-- Raw text values over 50 characters, per table and column.
WITH cells AS (
  SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info', 'prd_key', prd_key FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
  UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
  UNION ALL SELECT 'crm_sales_details', 'sls_prd_key', sls_prd_key FROM crm_sales_details
  UNION ALL SELECT 'erp_cust_az12', 'cid', cid FROM erp_cust_az12
  UNION ALL SELECT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101', 'cid', cid FROM erp_loc_a101
  UNION ALL SELECT 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2', 'id', id FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
)
SELECT table_name, column_name, value, count(*) AS rows FROM cells WHERE length(value) > 50
GROUP BY table_name, column_name, value

-- Watched text cells with leading or trailing spaces, raw and clean.
WITH __SILVER__,
cells AS (
  SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM crm_cust_info
  UNION ALL SELECT 'bronze', 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
  UNION ALL SELECT 'bronze', 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
  UNION ALL SELECT 'bronze', 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
  UNION ALL SELECT 'bronze', 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
  UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
  UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_key', cst_key FROM s_cust
  UNION ALL SELECT 'silver', 'crm_prd_info', 'prd_nm', prd_nm FROM s_prd
  UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 'cat', cat FROM s_cat
  UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 'subcat', subcat FROM s_cat
  UNION ALL SELECT 'silver', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM s_cat
)
SELECT * FROM cells WHERE value != trim(value, ' ')

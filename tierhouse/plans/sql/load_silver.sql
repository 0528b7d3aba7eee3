-- Rows read from each bronze table and written to its silver table.
WITH __SILVER__
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM crm_cust_info) AS rows_read, (SELECT count(*) FROM s_cust) AS rows_written
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM s_prd)
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM s_sales)
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM s_az)
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM s_loc)
UNION ALL SELECT 'erp_px_cat_g1v2', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM s_cat)

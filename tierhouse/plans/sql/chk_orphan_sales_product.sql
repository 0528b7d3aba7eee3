-- Raw sales lines whose product key is not among the clean product keys.
WITH __SILVER__
SELECT sls_ord_num, sls_prd_key FROM crm_sales_details WHERE sls_prd_key NOT IN (SELECT prd_key FROM s_prd)

-- Raw sales lines whose customer id is not among the clean customer ids.
WITH __SILVER__
SELECT sls_ord_num, sls_cust_id FROM crm_sales_details WHERE sls_cust_id NOT IN (SELECT cst_id FROM s_cust)

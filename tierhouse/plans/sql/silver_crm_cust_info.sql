-- Clean silver table crm_cust_info.
WITH __SILVER__
SELECT * FROM s_cust

-- Clean silver table erp_cust_az12.
WITH __SILVER__
SELECT * FROM s_az

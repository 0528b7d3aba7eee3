-- Clean silver table erp_loc_a101.
WITH __SILVER__
SELECT * FROM s_loc

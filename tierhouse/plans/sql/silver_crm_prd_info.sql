-- Clean silver table crm_prd_info.
WITH __SILVER__
SELECT * FROM s_prd

-- Clean silver table erp_px_cat_g1v2.
WITH __SILVER__
SELECT * FROM s_cat

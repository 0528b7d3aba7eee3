-- Category ids that no clean product uses.
WITH __SILVER__
SELECT id FROM erp_px_cat_g1v2 WHERE id NOT IN (SELECT cat_id FROM s_prd)

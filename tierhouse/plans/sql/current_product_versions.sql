-- Current version of every raw product key.
WITH __SILVER__
SELECT prd_id, cat_id, prd_key, prd_start_dt FROM s_prd WHERE prd_end_dt IS NULL

-- Product versions ending before they start, raw and clean.
WITH __SILVER__
SELECT 'bronze' AS layer, prd_id, prd_start_dt, prd_end_dt FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
UNION ALL
SELECT 'silver', prd_id, prd_start_dt, prd_end_dt FROM s_prd WHERE prd_end_dt < prd_start_dt

-- Product versions with negative or missing cost, raw and clean.
WITH __SILVER__
SELECT 'bronze' AS layer, prd_id, prd_cost FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
UNION ALL
SELECT 'silver', prd_id, prd_cost FROM s_prd WHERE prd_cost < 0 OR prd_cost IS NULL

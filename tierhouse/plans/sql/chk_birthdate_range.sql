-- Future raw birth dates; clean birth dates outside 1924-01-01 .. as_of.
WITH __SILVER__
SELECT 'bronze' AS layer, cid, bdate FROM erp_cust_az12 WHERE bdate > DATE '2026-01-01'
UNION ALL
SELECT DISTINCT 'silver', CAST(NULL AS VARCHAR), bdate FROM s_az
WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2026-01-01'

-- Clean customer and product ids NULL or repeated.
WITH __SILVER__
SELECT 'crm_cust_info' AS table_name, cst_id AS id, count(*) AS rows FROM s_cust
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', prd_id, count(*) FROM s_prd GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL

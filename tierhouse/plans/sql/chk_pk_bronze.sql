-- Raw customer ids NULL or repeated, raw product ids repeated.
SELECT 'crm_cust_info' AS table_name, cst_id AS id, count(*) AS rows FROM crm_cust_info
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', prd_id, count(*) FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1

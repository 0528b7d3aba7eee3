-- Cleaned ERP customer numbers occurring in several rows of one table.
WITH __SILVER__,
az AS (SELECT cid, count(*) AS n FROM s_az GROUP BY cid, bdate, gen),
loc AS (SELECT cid, count(*) AS n FROM s_loc GROUP BY cid, cntry)
SELECT 'erp_cust_az12' AS table_name, cid, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants FROM az
GROUP BY cid HAVING sum(n) > 1
UNION ALL
SELECT 'erp_loc_a101', cid, CAST(sum(n) AS BIGINT), count(*) FROM loc GROUP BY cid HAVING sum(n) > 1

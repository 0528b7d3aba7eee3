-- Distinct ERP customer ids with their CRM customer number.
SELECT DISTINCT cid, CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS clean_cid
FROM erp_cust_az12

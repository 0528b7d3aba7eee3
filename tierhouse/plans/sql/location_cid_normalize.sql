-- Distinct ERP location ids with their CRM customer number.
SELECT DISTINCT cid, CASE WHEN starts_with(cid, 'AW-') THEN replace(cid, '-', '') ELSE cid END AS clean_cid
FROM erp_loc_a101

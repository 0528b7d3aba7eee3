-- ERP location rows whose cleaned id is not among the raw CRM customer numbers.
SELECT cid, clean_cid FROM (
  SELECT cid, CASE WHEN starts_with(cid, 'AW-') THEN replace(cid, '-', '') ELSE cid END AS clean_cid FROM erp_loc_a101)
WHERE clean_cid NOT IN (SELECT cst_key FROM crm_cust_info)

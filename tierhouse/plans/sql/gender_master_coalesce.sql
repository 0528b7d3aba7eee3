-- Customer gender choice per (CRM, ERP) gender pair.
WITH __SILVER__
SELECT c.cst_gndr AS crm_gender, a.gen AS erp_gender,
  CASE WHEN c.cst_gndr = 'n/a' THEN coalesce(a.gen, 'n/a') ELSE c.cst_gndr END AS gender,
  count(*) AS rows
FROM s_cust c LEFT JOIN s_az a ON a.cid = c.cst_key
GROUP BY 1, 2

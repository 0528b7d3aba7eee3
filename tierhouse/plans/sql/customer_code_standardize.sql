-- CRM marital status and gender codes with labels and counts.
SELECT 'cst_marital_status' AS column_name, cst_marital_status AS code,
  CASE WHEN cst_marital_status IS NULL THEN 'n/a'
       WHEN upper(trim(cst_marital_status, ' ')) = 'S' THEN 'Single'
       WHEN upper(trim(cst_marital_status, ' ')) = 'M' THEN 'Married' END AS label,
  count(*) AS rows
FROM crm_cust_info GROUP BY cst_marital_status
UNION ALL
SELECT 'cst_gndr', cst_gndr,
  CASE WHEN cst_gndr IS NULL THEN 'n/a'
       WHEN upper(trim(cst_gndr, ' ')) = 'F' THEN 'Female'
       WHEN upper(trim(cst_gndr, ' ')) = 'M' THEN 'Male' END,
  count(*)
FROM crm_cust_info GROUP BY cst_gndr

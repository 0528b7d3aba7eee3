s_cust AS (
  SELECT cst_id, cst_key,
    trim(cst_firstname, ' ') AS cst_firstname,
    trim(cst_lastname, ' ') AS cst_lastname,
    CASE WHEN cst_marital_status IS NULL THEN 'n/a'
         WHEN upper(trim(cst_marital_status, ' ')) = 'S' THEN 'Single'
         WHEN upper(trim(cst_marital_status, ' ')) = 'M' THEN 'Married' END AS cst_marital_status,
    CASE WHEN cst_gndr IS NULL THEN 'n/a'
         WHEN upper(trim(cst_gndr, ' ')) = 'F' THEN 'Female'
         WHEN upper(trim(cst_gndr, ' ')) = 'M' THEN 'Male' END AS cst_gndr,
    cst_create_date,
    TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
               cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
    FROM crm_cust_info WHERE cst_id IS NOT NULL)
  WHERE rn = 1
),
s_prd AS (
  SELECT prd_id,
    replace(substring(raw_key, 1, 5), '-', '_') AS cat_id,
    substring(raw_key, 7) AS prd_key,
    prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
         WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
    prd_start_dt,
    CAST(next_start - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
    TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM (
    SELECT prd_id, prd_key AS raw_key, prd_nm, prd_cost, prd_line, prd_start_dt,
      lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS next_start
    FROM crm_prd_info)
),
s_sales AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id,
    CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
    CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
    CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
         THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
         THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS sls_sales,
    sls_quantity,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN CAST(abs(sls_sales) // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS sls_price,
    TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM crm_sales_details
),
s_az AS (
  SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END AS cid,
    CASE WHEN bdate > DATE '2026-01-01' THEN NULL ELSE bdate END AS bdate,
    CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
         WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
    TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM erp_cust_az12
),
s_loc AS (
  SELECT CASE WHEN starts_with(cid, 'AW-') THEN replace(cid, '-', '') ELSE cid END AS cid,
    CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
         WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
         WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
         ELSE trim(cntry, ' ') END AS cntry,
    TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM erp_loc_a101
),
s_cat AS (
  SELECT id, cat, subcat, maintenance, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date
  FROM erp_px_cat_g1v2
)

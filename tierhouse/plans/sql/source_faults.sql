-- Faulty raw records with the checks they fail, in order.
WITH __SILVER__,
clean_sales AS (
  SELECT sls_ord_num,
    sls_sales IS DISTINCT FROM (CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != CAST(sls_quantity AS BIGINT) * abs(sls_price)
      THEN CAST(sls_quantity AS BIGINT) * abs(sls_price) ELSE sls_sales END)
    OR sls_price IS DISTINCT FROM (CASE WHEN sls_price IS NULL OR sls_price <= 0
      THEN abs(sls_sales) // nullif(sls_quantity, 0) ELSE sls_price END) AS repaired
  FROM crm_sales_details
),
sales_dates AS (
  SELECT row_id, sls_ord_num,
    d <= 0 OR length(CAST(d AS VARCHAR)) != 8 OR d > 20500101 OR d < 19000101 AS out_of_range,
    d > 0 AND length(CAST(d AS VARCHAR)) = 8 AND try_strptime(CAST(d AS VARCHAR), '%Y%m%d') IS NULL AS nondate
  FROM (SELECT row_number() OVER () AS row_id, sls_ord_num, unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS d FROM crm_sales_details)
),
faults AS (
  SELECT 'crm_cust_info' AS table_name, CAST(cst_id AS VARCHAR) AS record_key, 'chk_pk_bronze' AS check_name
  FROM (SELECT cst_id, count(*) OVER (PARTITION BY cst_id) AS n FROM crm_cust_info) WHERE n > 1 OR cst_id IS NULL
  UNION ALL SELECT 'crm_prd_info', CAST(prd_id AS VARCHAR), 'chk_pk_bronze'
  FROM (SELECT prd_id, count(*) OVER (PARTITION BY prd_id) AS n FROM crm_prd_info) WHERE n > 1
  UNION ALL SELECT 'crm_cust_info', CAST(cst_id AS VARCHAR), 'chk_untrimmed' FROM crm_cust_info
  WHERE cst_key != trim(cst_key, ' ') OR cst_firstname != trim(cst_firstname, ' ') OR cst_lastname != trim(cst_lastname, ' ')
  UNION ALL SELECT 'crm_prd_info', CAST(prd_id AS VARCHAR), 'chk_untrimmed' FROM crm_prd_info WHERE prd_nm != trim(prd_nm, ' ')
  UNION ALL SELECT 'crm_sales_details', sls_ord_num, 'chk_untrimmed' FROM crm_sales_details WHERE sls_ord_num != trim(sls_ord_num, ' ')
  UNION ALL SELECT 'erp_px_cat_g1v2', id, 'chk_untrimmed' FROM erp_px_cat_g1v2 WHERE maintenance != trim(maintenance, ' ')
  UNION ALL SELECT 'crm_cust_info', CAST(cst_id AS VARCHAR), 'chk_text_length' FROM crm_cust_info
  WHERE greatest(length(cst_key), length(cst_firstname), length(cst_lastname), length(cst_marital_status), length(cst_gndr)) > 50
  UNION ALL SELECT 'crm_prd_info', CAST(prd_id AS VARCHAR), 'chk_text_length' FROM crm_prd_info
  WHERE greatest(length(prd_key), length(prd_nm), length(prd_line)) > 50
  UNION ALL SELECT 'crm_sales_details', sls_ord_num, 'chk_text_length' FROM crm_sales_details
  WHERE greatest(length(sls_ord_num), length(sls_prd_key)) > 50
  UNION ALL SELECT 'erp_cust_az12', cid, 'chk_text_length' FROM erp_cust_az12 WHERE greatest(length(cid), length(gen)) > 50
  UNION ALL SELECT 'erp_loc_a101', cid, 'chk_text_length' FROM erp_loc_a101 WHERE greatest(length(cid), length(cntry)) > 50
  UNION ALL SELECT 'erp_px_cat_g1v2', id, 'chk_text_length' FROM erp_px_cat_g1v2
  WHERE greatest(length(id), length(cat), length(subcat), length(maintenance)) > 50
  UNION ALL SELECT 'crm_prd_info', CAST(prd_id AS VARCHAR), 'chk_value_range_cost' FROM crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
  UNION ALL SELECT 'crm_prd_info', CAST(prd_id AS VARCHAR), 'chk_date_order_products' FROM crm_prd_info WHERE prd_end_dt < prd_start_dt
  UNION ALL SELECT 'crm_sales_details', sls_ord_num, 'chk_date_order_sales' FROM crm_sales_details
  WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
  UNION ALL SELECT 'crm_sales_details', any_value(sls_ord_num), 'chk_invalid_yyyymmdd' FROM sales_dates GROUP BY row_id HAVING bool_or(out_of_range)
  UNION ALL SELECT 'crm_sales_details', any_value(sls_ord_num), 'chk_nondate_yyyymmdd' FROM sales_dates GROUP BY row_id HAVING bool_or(nondate)
  UNION ALL SELECT 'crm_sales_details', sls_ord_num, 'sales_amount_repair' FROM clean_sales WHERE repaired
  UNION ALL SELECT 'erp_cust_az12', cid, 'chk_birthdate_range' FROM erp_cust_az12 WHERE bdate > DATE '2026-01-01'
  UNION ALL SELECT 'crm_sales_details', sls_ord_num, 'chk_orphan_sales_product' FROM crm_sales_details
  WHERE sls_prd_key NOT IN (SELECT prd_key FROM s_prd)
  UNION ALL SELECT 'crm_sales_details', sls_ord_num, 'chk_orphan_sales_customer' FROM crm_sales_details
  WHERE sls_cust_id NOT IN (SELECT cst_id FROM s_cust)
  UNION ALL SELECT 'erp_cust_az12', cid, 'chk_orphan_erp_cust' FROM erp_cust_az12
  WHERE CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4) ELSE cid END NOT IN (SELECT cst_key FROM crm_cust_info)
  UNION ALL SELECT 'erp_loc_a101', cid, 'chk_orphan_erp_loc' FROM erp_loc_a101
  WHERE CASE WHEN starts_with(cid, 'AW-') THEN replace(cid, '-', '') ELSE cid END NOT IN (SELECT cst_key FROM crm_cust_info)
  UNION ALL SELECT 'erp_px_cat_g1v2', id, 'chk_orphan_category' FROM erp_px_cat_g1v2 WHERE id NOT IN (SELECT cat_id FROM s_prd)
)
SELECT row_number() OVER (ORDER BY table_name, record_key NULLS FIRST, check_name) AS position, *
FROM (SELECT table_name, record_key, check_name, count(*) AS rows FROM faults GROUP BY ALL)

-- Keys that find nothing on the other side, and the key there that differs in spelling only.
WITH __SILVER__,
here AS (
  SELECT 'erp_cust_az12' AS table_name, cid AS key_value, true AS customer FROM s_az
  UNION ALL SELECT 'erp_loc_a101', cid, true FROM s_loc
  UNION ALL SELECT 'crm_sales_details', sls_prd_key, false FROM s_sales
  UNION ALL SELECT 'crm_prd_info', cat_id, false FROM s_prd
),
there AS (
  SELECT DISTINCT * FROM (
    SELECT unnest(['erp_cust_az12', 'erp_loc_a101']) AS table_name, cst_key AS k FROM s_cust
    UNION ALL SELECT 'crm_sales_details', prd_key FROM s_prd
    UNION ALL SELECT 'crm_prd_info', id FROM s_cat)
  WHERE k IS NOT NULL
),
lost AS (
  SELECT table_name, key_value, customer, count(*) AS rows FROM here h
  WHERE key_value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM there t WHERE t.table_name = h.table_name AND t.k = h.key_value)
  GROUP BY ALL
),
alike AS (
  SELECT l.table_name, l.key_value, t.k
  FROM (SELECT *, lower(regexp_replace(key_value, '[^A-Za-z0-9]', '', 'g')) AS plain FROM lost) l
  JOIN (SELECT *, lower(regexp_replace(k, '[^A-Za-z0-9]', '', 'g')) AS plain FROM there) t
    ON t.table_name = l.table_name
    AND CASE WHEN customer THEN regexp_replace(l.plain, '^(nas)+', '') ELSE l.plain END
      = CASE WHEN customer THEN regexp_replace(t.plain, '^(nas)+', '') ELSE t.plain END
    AND CASE WHEN customer THEN regexp_replace(l.plain, '^(nas)+', '') ELSE l.plain END != ''
)
SELECT l.table_name, l.key_value, any_value(l.rows) AS rows, count(a.k) AS candidates,
  CASE WHEN count(a.k) = 1 THEN min(a.k) END AS suggestion
FROM lost l LEFT JOIN alike a USING (table_name, key_value) GROUP BY l.table_name, l.key_value

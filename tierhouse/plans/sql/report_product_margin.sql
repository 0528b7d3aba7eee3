-- Sales lines costed with the product version valid on their order date, per version.
WITH __SILVER__,
numbered AS (SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt, s.sls_sales, s.sls_quantity, row_number() OVER () AS line FROM s_sales s),
valid AS (
  SELECT line, p.prd_id, p.prd_key, p.prd_start_dt, p.prd_cost
  FROM numbered JOIN s_prd p ON p.prd_key = sls_prd_key AND p.prd_start_dt <= sls_order_dt
  JOIN crm_prd_info raw ON raw.prd_id = p.prd_id
  QUALIFY row_number() OVER (PARTITION BY line, raw.prd_key ORDER BY p.prd_start_dt DESC, p.prd_id DESC) = 1)
SELECT prd_id AS product_id, prd_key AS product_number, prd_start_dt AS start_date, prd_cost AS unit_cost, count(*) AS lines,
  CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS sales_amount,
  CAST(sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS BIGINT) AS cost_amount,
  CAST(sum(sls_sales) - sum(CAST(sls_quantity AS BIGINT) * prd_cost) AS BIGINT) AS margin
FROM numbered LEFT JOIN valid USING (line) GROUP BY ALL

-- Revenue per order month in every layer.
WITH __SILVER__,
__GOLD__,
cleaned AS (
  SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, count(*) AS source_lines,
    coalesce(sum(sls_sales), 0) AS silver_amount FROM s_sales GROUP BY ALL
),
given AS (
  SELECT CAST(date_trunc('month', CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
      THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END) AS DATE) AS order_month,
    coalesce(sum(sls_sales), 0) AS source_amount FROM crm_sales_details GROUP BY ALL
),
fact AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS gold_lines, coalesce(sum(sales_amount), 0) AS gold_amount,
    coalesce(sum(sales_amount) FILTER (customer_key IS NULL OR product_key IS NULL), 0) AS unassigned_amount
  FROM g_fact GROUP BY ALL
)
SELECT c.order_month, source_lines, gold_lines, CAST(source_amount AS BIGINT) AS source_amount, CAST(silver_amount AS BIGINT) AS silver_amount,
  CAST(gold_amount AS BIGINT) AS gold_amount, CAST(silver_amount - source_amount AS BIGINT) AS repaired_amount,
  CAST(gold_amount - silver_amount AS BIGINT) AS fanout_amount, CAST(unassigned_amount AS BIGINT) AS unassigned_amount
FROM cleaned c
JOIN given g ON g.order_month IS NOT DISTINCT FROM c.order_month
JOIN fact f ON f.order_month IS NOT DISTINCT FROM c.order_month

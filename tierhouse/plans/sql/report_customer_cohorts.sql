-- Customers by month of first purchase, and what they buy in the months after it.
WITH __SILVER__,
lines AS (SELECT * FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM s_cust)),
cohorts AS (SELECT sls_cust_id AS id, date_trunc('month', min(sls_order_dt))::DATE AS cohort_month FROM lines GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, sls_order_dt) AS INT) AS months_since, cohort_customers,
  count(DISTINCT sls_cust_id) AS customers, count(DISTINCT sls_ord_num) AS orders,
  CAST(sum(sls_sales) AS BIGINT) AS sales_amount, count(DISTINCT sls_cust_id) / cohort_customers AS retention
FROM lines JOIN cohorts ON id = sls_cust_id JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3

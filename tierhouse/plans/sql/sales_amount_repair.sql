-- Raw amount triples with repaired sales and price, consistency and counts.
WITH g AS (
  SELECT sls_sales, sls_quantity, sls_price, count(*) AS rows FROM crm_sales_details
  GROUP BY sls_sales, sls_quantity, sls_price
),
r AS (
  SELECT *,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
         THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS new_sales,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
         THEN CAST(abs(sls_sales) // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS new_price
  FROM g
)
SELECT sls_sales, sls_quantity, sls_price, new_sales, new_price,
  coalesce(new_sales > 0 AND sls_quantity > 0 AND new_price > 0 AND new_sales = sls_quantity * new_price, false) AS consistent,
  rows
FROM r

-- Inconsistent clean sales lines with the values the repair rules would give them.
WITH __SILVER__
SELECT sls_sales, sls_quantity, sls_price,
  CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
       THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS re_sales,
  CASE WHEN sls_price IS NULL OR sls_price <= 0
       THEN CAST(abs(sls_sales) // nullif(sls_quantity, 0) AS INTEGER) ELSE sls_price END AS re_price
FROM s_sales
WHERE NOT coalesce(sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price, false)

-- Distinct clean amount triples that break sales = quantity * price or are not positive.
WITH __SILVER__
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM s_sales
WHERE NOT coalesce(sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_quantity * sls_price, false)

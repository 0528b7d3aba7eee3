-- Pairs of products in the same order.
WITH baskets AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details),
each AS (SELECT p, count(*) AS n FROM baskets GROUP BY p)
SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together,
  any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
  CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT o) FROM baskets) / (CAST(any_value(x.n) AS DOUBLE) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p JOIN each x ON x.p = a.p JOIN each y ON y.p = b.p
GROUP BY a.p, b.p

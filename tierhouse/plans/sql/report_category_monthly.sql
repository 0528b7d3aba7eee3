-- Sales trend per product category and order month.
WITH __SILVER__, __GOLD__
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, category, count(*) AS lines,
  count(DISTINCT order_number) AS orders, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM g_flat GROUP BY 1, 2

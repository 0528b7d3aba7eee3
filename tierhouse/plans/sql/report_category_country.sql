-- Sales by product category and customer country.
WITH __SILVER__, __GOLD__
SELECT category, country, count(*) AS lines, count(DISTINCT order_number) AS orders,
  CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM g_flat GROUP BY category, country

-- Monthly sales trend over the flat sales table.
WITH __SILVER__, __GOLD__
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(DISTINCT order_number) AS orders,
  count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
  count(DISTINCT customer_id) AS customers
FROM g_flat GROUP BY 1

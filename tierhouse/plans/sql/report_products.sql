-- Product performance over the flat sales table.
WITH __SILVER__, __GOLD__
SELECT product_id, any_value(product_number) AS product_number, any_value(product_name) AS product_name,
  any_value(category) AS category, count(DISTINCT order_number) AS orders,
  count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS quantity,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
  CASE WHEN sum(quantity) != 0 THEN CAST(sum(sales_amount) AS DOUBLE) / sum(quantity) END AS avg_selling_price
FROM g_flat WHERE product_id IS NOT NULL GROUP BY product_id

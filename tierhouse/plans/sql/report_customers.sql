-- Customer behaviour over the flat sales table.
WITH __SILVER__, __GOLD__
SELECT customer_id, any_value(customer_number) AS customer_number, count(DISTINCT order_number) AS orders,
  count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS sales_amount, CAST(sum(quantity) AS BIGINT) AS quantity,
  min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM g_flat WHERE customer_id IS NOT NULL GROUP BY customer_id

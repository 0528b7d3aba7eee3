-- Customers segmented by history span (calendar months) and spending.
WITH __SILVER__, __GOLD__,
c AS (
  SELECT customer_id, any_value(customer_number) AS customer_number, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date, count(DISTINCT order_number) AS orders,
    CAST(sum(sales_amount) AS BIGINT) AS sales_amount
  FROM g_flat WHERE customer_id IS NOT NULL GROUP BY customer_id
),
s AS (
  SELECT customer_id, customer_number, first_order_date, last_order_date,
    CAST((year(last_order_date) * 12 + month(last_order_date)) - (year(first_order_date) * 12 + month(first_order_date)) AS INTEGER) AS lifespan_months,
    orders, sales_amount
  FROM c
)
SELECT *,
  CASE WHEN coalesce(lifespan_months >= 12, false) AND coalesce(sales_amount > 5000, false) THEN 'VIP'
       WHEN coalesce(lifespan_months >= 12, false) THEN 'Regular' ELSE 'New' END AS segment
FROM s

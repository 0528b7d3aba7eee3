-- Top products by sales per category, ties kept.
WITH __SILVER__, __GOLD__,
p AS (
  SELECT product_id, any_value(product_number) AS product_number, any_value(product_name) AS product_name,
    any_value(category) AS category, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
    CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_number) AS orders
  FROM g_flat WHERE product_id IS NOT NULL GROUP BY product_id
),
r AS (
  SELECT *, rank() OVER (PARTITION BY category ORDER BY sales_amount DESC NULLS LAST) AS sales_rank FROM p
)
SELECT category, sales_rank, product_id, product_number, product_name, sales_amount, quantity, orders
FROM r WHERE sales_rank <= 5

-- Fact rows connected to no customer or no product.
WITH __SILVER__, __GOLD__
SELECT f.order_number, f.customer_key, f.product_key, f.sales_amount
FROM g_fact f
LEFT JOIN g_cust c ON c.customer_key = f.customer_key
LEFT JOIN g_prd p ON p.product_key = f.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL

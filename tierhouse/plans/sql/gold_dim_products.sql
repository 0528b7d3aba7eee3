-- Gold table dim_products.
WITH __SILVER__, __GOLD__
SELECT * FROM g_prd

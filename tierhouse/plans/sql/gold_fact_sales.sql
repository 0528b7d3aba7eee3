-- Gold table fact_sales.
WITH __SILVER__, __GOLD__
SELECT * FROM g_fact

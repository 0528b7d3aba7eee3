-- Gold table dim_customers.
WITH __SILVER__, __GOLD__
SELECT * FROM g_cust

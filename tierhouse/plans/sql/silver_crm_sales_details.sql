-- Clean silver table crm_sales_details.
WITH __SILVER__
SELECT * FROM s_sales

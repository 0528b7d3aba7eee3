-- Sales lines ordered after shipping or due date, per layer.
WITH __SILVER__
SELECT 'bronze' AS layer, count(*) FILTER (WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt) AS violations
FROM crm_sales_details
UNION ALL
SELECT 'silver', count(*) FILTER (WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt) FROM s_sales

-- Dense customer keys by ascending customer id.
WITH __SILVER__
SELECT cst_id AS customer_id, CAST(row_number() OVER (ORDER BY cst_id) AS BIGINT) AS customer_key FROM s_cust

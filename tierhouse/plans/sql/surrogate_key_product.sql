-- Dense product keys by product number over current versions.
WITH __SILVER__
SELECT prd_id AS product_id, prd_key AS product_number,
  CAST(row_number() OVER (ORDER BY prd_key NULLS FIRST, prd_id) AS BIGINT) AS product_key
FROM s_prd WHERE prd_end_dt IS NULL

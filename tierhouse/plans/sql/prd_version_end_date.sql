-- Raw product versions closed the day before the next version starts.
SELECT prd_id, prd_key, prd_start_dt,
  CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info

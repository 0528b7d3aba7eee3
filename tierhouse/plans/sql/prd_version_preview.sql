-- Raw product versions with the next version's start date.
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
  lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS next_start_dt
FROM crm_prd_info

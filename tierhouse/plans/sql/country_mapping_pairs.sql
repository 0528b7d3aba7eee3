-- Distinct raw country values with their standard country.
SELECT DISTINCT cntry,
  CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
       WHEN upper(trim(cntry, ' ')) = 'DE' THEN 'Germany'
       WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
       ELSE trim(cntry, ' ') END AS mapped
FROM erp_loc_a101

-- Product line codes with names and counts.
SELECT prd_line,
  CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
       WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS line_name,
  count(*) AS rows
FROM crm_prd_info GROUP BY prd_line

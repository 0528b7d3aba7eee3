-- Customers whose latest raw rows hold several distinct rows.
WITH r AS (SELECT * FROM crm_cust_info WHERE cst_id IS NOT NULL),
latest AS (SELECT cst_id, max(cst_create_date) AS latest_date FROM r GROUP BY cst_id),
on_latest AS (
  SELECT r.*, l.latest_date FROM r JOIN latest l ON r.cst_id = l.cst_id
  WHERE l.latest_date IS NULL OR r.cst_create_date = l.latest_date
),
variants AS (
  SELECT cst_id, latest_date, count(*) AS n FROM on_latest
  GROUP BY cst_id, latest_date, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date
)
SELECT cst_id, latest_date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants FROM variants
GROUP BY cst_id, latest_date HAVING count(*) > 1

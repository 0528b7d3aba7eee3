g_cust AS (
  SELECT CAST(row_number() OVER (
      ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
               last_name NULLS FIRST, country NULLS FIRST, gender NULLS FIRST, marital_status NULLS FIRST,
               create_date NULLS FIRST, birthdate NULLS FIRST) AS BIGINT) AS customer_key, *
  FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
      c.cst_lastname AS last_name, l.cntry AS country,
      CASE WHEN c.cst_gndr = 'n/a' THEN coalesce(a.gen, 'n/a') ELSE c.cst_gndr END AS gender,
      c.cst_marital_status AS marital_status, c.cst_create_date AS create_date, a.bdate AS birthdate
    FROM s_cust c
    LEFT JOIN s_az a ON a.cid = c.cst_key
    LEFT JOIN s_loc l ON l.cid = c.cst_key)
),
g_prd AS (
  SELECT CAST(row_number() OVER (ORDER BY product_number NULLS FIRST, product_id) AS BIGINT) AS product_key, *
  FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
      p.cat_id AS category_id, c.cat AS category, c.subcat AS subcategory, c.maintenance,
      p.prd_cost AS cost, p.prd_line AS product_line, p.prd_start_dt AS start_date
    FROM s_prd p LEFT JOIN s_cat c ON p.cat_id = c.id
    WHERE p.prd_end_dt IS NULL)
),
g_fact AS (
  SELECT s.sls_ord_num AS order_number, c.customer_key, p.product_key, s.sls_order_dt AS order_date,
    s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
    s.sls_quantity AS quantity, s.sls_price AS price
  FROM s_sales s
  LEFT JOIN g_cust c ON c.customer_id = s.sls_cust_id
  LEFT JOIN g_prd p ON p.product_number = s.sls_prd_key
),
g_flat AS (
  SELECT f.order_number, f.order_date, f.shipping_date, f.due_date, f.sales_amount, f.quantity, f.price,
    c.customer_id, c.customer_number, c.first_name, c.last_name, c.country, c.gender,
    p.product_id, p.product_number, p.product_name, p.category, p.subcategory, p.product_line
  FROM g_fact f
  LEFT JOIN g_cust c ON c.customer_key = f.customer_key
  LEFT JOIN g_prd p ON p.product_key = f.product_key
)

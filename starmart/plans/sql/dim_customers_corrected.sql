SELECT row_number() OVER (ORDER BY cst_create_date DESC, cst_id) AS customer_key,
       cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
       cst_lastname AS last_name,
       (SELECT min(cntry) FROM clean_locations WHERE cid = right(cst_key, 5)) AS country,
       cst_marital_status AS marital_status, cst_gndr AS gender,
       (SELECT min(bdate) FROM clean_demographics WHERE cid = right(cst_key, 5)) AS birthdate,
       cst_create_date AS create_date
FROM clean_customers

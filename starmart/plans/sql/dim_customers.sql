SELECT row_number() OVER (ORDER BY cst_create_date DESC, cst_id, cntry, bdate) AS customer_key,
       cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
       cst_lastname AS last_name, cntry AS country, cst_marital_status AS marital_status,
       cst_gndr AS gender, bdate AS birthdate, cst_create_date AS create_date
FROM clean_customers
LEFT JOIN clean_demographics d ON d.cid IS NOT DISTINCT FROM cst_key
LEFT JOIN clean_locations l ON l.cid IS NOT DISTINCT FROM cst_key

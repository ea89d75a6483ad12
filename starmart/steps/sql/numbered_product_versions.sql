SELECT row_number() OVER (ORDER BY prd_key, prd_start_dt, prd_id) AS version_key,
       prd_key, prd_start_dt, prd_id
FROM clean_products

SELECT customer_key, customer_id AS cst_id, create_date AS cst_create_date
FROM dim_customers_corrected

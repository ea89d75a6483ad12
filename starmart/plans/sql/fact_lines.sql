-- The fact by the rules as written, without sales_key, whose order is free.
SELECT sls_ord_num AS order_number, product_key, customer_key,
       CASE WHEN sls_order_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE END AS order_date,
       CASE WHEN sls_ship_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_ship_dt::VARCHAR, '%Y%m%d')::DATE END AS shipping_date,
       CASE WHEN sls_due_dt BETWEEN 10000000 AND 99999999
            THEN try_strptime(sls_due_dt::VARCHAR, '%Y%m%d')::DATE END AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM clean_sales
JOIN dim_customers ON customer_id IS NOT DISTINCT FROM sls_cust_id
LEFT JOIN clean_products ON prd_key IS NOT DISTINCT FROM sls_prd_key
JOIN dim_products ON product_number IS NOT DISTINCT FROM prd_key

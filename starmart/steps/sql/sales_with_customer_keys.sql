SELECT sls_cust_id, sls_ord_num, customer_key
FROM standardised_sales
LEFT JOIN dim_customers_corrected ON customer_id = sls_cust_id

SELECT sls_cust_id AS customer_id, sls_ord_num AS order_number, sls_prd_key AS product_number,
       order_date, sls_sales AS sales_amount
FROM dated_sales
WHERE sls_cust_id IS NOT NULL AND order_date IS NOT NULL

SELECT *,
       CASE WHEN sls_cust_id IS NULL THEN 'missing'
            WHEN sls_cust_id IN (SELECT cst_id FROM clean_customers) THEN NULL
            WHEN sls_cust_id IN (SELECT cst_id FROM crm_cust_info) THEN 'dropped'
            ELSE 'unknown' END AS customer_problem,
       CASE WHEN sls_prd_key IS NULL THEN 'missing'
            WHEN sls_prd_key IN (SELECT prd_key FROM clean_products) THEN NULL
            ELSE 'unknown' END AS product_problem
FROM clean_sales_corrected
WHERE customer_problem IS NOT NULL OR product_problem IS NOT NULL

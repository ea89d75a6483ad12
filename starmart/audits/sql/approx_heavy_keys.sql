SELECT column_name, key_value, count(*) AS estimated_rows
FROM (SELECT 'sls_prd_key' AS column_name, sls_prd_key AS key_value FROM crm_sales_details
      UNION ALL SELECT 'sls_cust_id', sls_cust_id::VARCHAR FROM crm_sales_details)
GROUP BY column_name, key_value
HAVING estimated_rows * 200 >= (SELECT count(*) FROM crm_sales_details)

SELECT sls_sales, sls_quantity,
       abs(sls_sales) AS amount, abs(sls_quantity::BIGINT) AS quantity,
       count(*) AS row_count
FROM crm_sales_details
GROUP BY sls_sales, sls_quantity

SELECT * EXCLUDE (raw_number, ordered, shipped)
FROM standardised_sales
WHERE sls_cust_id IN (SELECT cst_id FROM clean_customers)
  AND sls_prd_key IN (SELECT prd_key FROM clean_products)

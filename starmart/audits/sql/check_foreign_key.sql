SELECT relation, key_value, count(*) AS child_rows
FROM (SELECT 'sales_customer' AS relation, sls_cust_id::VARCHAR AS key_value
      FROM clean_sales_corrected ANTI JOIN clean_customers ON cst_id = sls_cust_id
      UNION ALL
      SELECT 'sales_product', sls_prd_key
      FROM clean_sales_corrected ANTI JOIN clean_products ON prd_key = sls_prd_key
      UNION ALL
      SELECT 'product_category', prd_subcategory
      FROM clean_products ANTI JOIN clean_categories ON id = prd_subcategory)
WHERE key_value IS NOT NULL
GROUP BY ALL

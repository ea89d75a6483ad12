SELECT if(table_name SIMILAR TO '(crm|erp)_.*', 'transformation', 'curated') AS layer, table_name,
       row_count, coalesce(amount, 0)::DECIMAL(20, 2) AS amount
FROM (SELECT 'crm_cust_info' AS table_name, count(*) AS row_count, 0 AS amount FROM clean_customers
      UNION ALL SELECT 'crm_prd_info', count(*), 0 FROM clean_products
      UNION ALL SELECT 'crm_sales_details', count(*), sum(sls_sales) FROM clean_sales_corrected
      UNION ALL SELECT 'erp_cust_az12', count(*), 0 FROM clean_demographics
      UNION ALL SELECT 'erp_loc_a101', count(*), 0 FROM clean_locations
      UNION ALL SELECT 'erp_px_cat_g1v2', count(*), 0 FROM clean_categories
      UNION ALL SELECT 'dim_customers', count(*), 0 FROM dim_customers_corrected
      UNION ALL SELECT 'dim_products', count(*), 0 FROM dim_products
      UNION ALL SELECT 'fact_sales', count(*), sum(sales_amount) FROM fact_lines_corrected
      UNION ALL SELECT 'unresolved_sales', count(*), sum(sls_sales) FROM unresolved_sales)

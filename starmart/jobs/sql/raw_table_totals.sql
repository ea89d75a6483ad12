SELECT 'ingestion' AS layer, table_name, row_count, coalesce(amount, 0)::DECIMAL(20, 2) AS amount
FROM (SELECT 'crm_cust_info' AS table_name, count(*) AS row_count, 0 AS amount FROM crm_cust_info
      UNION ALL SELECT 'crm_prd_info', count(*), 0 FROM crm_prd_info
      UNION ALL SELECT 'crm_sales_details', count(*), sum(sls_sales) FROM crm_sales_details
      UNION ALL SELECT 'erp_cust_az12', count(*), 0 FROM erp_cust_az12
      UNION ALL SELECT 'erp_loc_a101', count(*), 0 FROM erp_loc_a101
      UNION ALL SELECT 'erp_px_cat_g1v2', count(*), 0 FROM erp_px_cat_g1v2)

SELECT table_name, key_1, key_2,
       if(key_1 IS NULL OR table_name = 'crm_sales_details' AND key_2 IS NULL, 'null', 'duplicate')
           AS problem,
       count(*) AS row_count
FROM (SELECT 'crm_sales_details' AS table_name, sls_ord_num AS key_1, sls_prd_key AS key_2
      FROM crm_sales_details
      UNION ALL SELECT 'crm_cust_info', cst_id::VARCHAR, NULL FROM crm_cust_info
      UNION ALL SELECT 'crm_prd_info', prd_id::VARCHAR, NULL FROM crm_prd_info
      UNION ALL SELECT 'erp_cust_az12', cid, NULL FROM erp_cust_az12
      UNION ALL SELECT 'erp_loc_a101', cid, NULL FROM erp_loc_a101
      UNION ALL SELECT 'erp_px_cat_g1v2', id, NULL FROM erp_px_cat_g1v2)
GROUP BY table_name, key_1, key_2
HAVING row_count > 1 OR problem = 'null'

SELECT table_name, count(texts) AS rows_loaded, 0::BIGINT AS rows_skipped,
       coalesce(sum(len(texts || others) - list_count(texts || others)), 0)::BIGINT AS null_cells,
       coalesce(sum(list_sum([length(text) FOR text IN texts])), 0)::BIGINT AS text_chars,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS amount
FROM (SELECT DISTINCT target_table AS table_name FROM declared_columns)
LEFT JOIN (
    SELECT 'crm_cust_info' AS table_name,
           [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS texts,
           [cst_id::VARCHAR, cst_create_date::VARCHAR] AS others, 0 AS amount
    FROM clean_customers
    UNION ALL
    SELECT 'crm_prd_info', [prd_key, prd_subcategory, prd_nm, prd_line],
           [prd_id, prd_cost]::VARCHAR[] || [prd_start_dt, prd_end_dt]::VARCHAR[], prd_cost
    FROM clean_products
    UNION ALL
    SELECT 'crm_sales_details', [sls_ord_num, sls_prd_key],
           [sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
            sls_price]::VARCHAR[], sls_sales
    FROM clean_sales
    UNION ALL SELECT 'erp_cust_az12', [cid, gen], [bdate::VARCHAR], 0 FROM clean_demographics
    UNION ALL SELECT 'erp_loc_a101', [cid, cntry], [], 0 FROM clean_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [id, cat, subcat, maintenance], [], 0 FROM clean_categories
) USING (table_name)
GROUP BY table_name

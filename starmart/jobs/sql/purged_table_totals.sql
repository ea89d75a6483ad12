-- What a purge with the cut-off 2022-01-01 leaves of a warehouse built from the raw tables.
WITH idle_ids AS (
    SELECT cst_id AS id FROM crm_cust_info WHERE cst_id IS NOT NULL
    EXCEPT SELECT cst_id FROM crm_cust_info WHERE cst_create_date >= DATE '2022-01-01'
    EXCEPT SELECT sls_cust_id FROM clean_sales_corrected WHERE sls_order_dt >= 20220101
), idle_codes AS (
    SELECT nullif(right(trim(cst_key, $whitespace), 5), '') AS code
    FROM crm_cust_info WHERE cst_id IS NOT NULL
    GROUP BY code HAVING bool_and(cst_id IN (FROM idle_ids))
)
SELECT layer, table_name, count(nulls) AS rows_before,
       count(nulls) FILTER (goes IS NOT TRUE) AS rows_after,
       coalesce(sum(nulls) FILTER (goes IS NOT TRUE), 0)::BIGINT AS null_cells
FROM (SELECT layer, table_name FROM raw_table_totals
      UNION ALL SELECT layer, table_name FROM derived_table_totals)
LEFT JOIN (
    SELECT 'ingestion' AS layer, 'crm_cust_info' AS table_name, $null_cells AS nulls,
           cst_id IN (FROM idle_ids) AS goes FROM crm_cust_info
    UNION ALL SELECT 'ingestion', 'crm_prd_info', $null_cells, false FROM crm_prd_info
    UNION ALL SELECT 'ingestion', 'crm_sales_details', $null_cells, false FROM crm_sales_details
    UNION ALL SELECT 'ingestion', 'erp_cust_az12', $null_cells,
                     trim(right(cid, 5), $whitespace) IN (FROM idle_codes) FROM erp_cust_az12
    UNION ALL SELECT 'ingestion', 'erp_loc_a101', $null_cells,
                     trim(right(trim(cid, $whitespace), 5), $whitespace) IN (FROM idle_codes)
              FROM erp_loc_a101
    UNION ALL SELECT 'ingestion', 'erp_px_cat_g1v2', $null_cells, false FROM erp_px_cat_g1v2
    UNION ALL SELECT 'transformation', 'crm_cust_info', $null_cells, cst_id IN (FROM idle_ids)
              FROM clean_customers
    UNION ALL SELECT 'transformation', 'crm_prd_info', $null_cells, false FROM clean_products
    UNION ALL SELECT 'transformation', 'crm_sales_details', $null_cells, false
              FROM clean_sales_corrected
    UNION ALL SELECT 'transformation', 'erp_cust_az12', $null_cells, cid IN (FROM idle_codes)
              FROM clean_demographics
    UNION ALL SELECT 'transformation', 'erp_loc_a101', $null_cells, cid IN (FROM idle_codes)
              FROM clean_locations
    UNION ALL SELECT 'transformation', 'erp_px_cat_g1v2', $null_cells, false FROM clean_categories
    UNION ALL SELECT 'curated', 'dim_customers', if(customer_id IN (FROM idle_ids), 8, $null_cells),
                     false FROM dim_customers_corrected
    UNION ALL SELECT 'curated', 'dim_products', $null_cells, false FROM dim_products
    UNION ALL SELECT 'curated', 'fact_sales', $null_cells, false FROM fact_lines_corrected
    UNION ALL SELECT 'curated', 'unresolved_sales', $null_cells, false FROM unresolved_sales
) USING (layer, table_name)
GROUP BY layer, table_name

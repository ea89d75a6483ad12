SELECT sls_ord_num, sls_prd_key, prd_id, prd_key, product_key
FROM sales_with_all_versions
LEFT JOIN dim_products ON product_number IS NOT DISTINCT FROM prd_key

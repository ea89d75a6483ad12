SELECT sls_ord_num, sls_prd_key, prd_id, prd_key
FROM standardised_sales
LEFT JOIN clean_products ON prd_key IS NOT DISTINCT FROM sls_prd_key

SELECT cst_id, cst_key, cntry
FROM clean_customers
LEFT JOIN clean_locations ON cid IS NOT DISTINCT FROM cst_key

SELECT cst_id, cst_key, cntry, cst_key IS NULL AS by_null_key
FROM clean_customers
JOIN clean_locations ON cid IS NOT DISTINCT FROM cst_key

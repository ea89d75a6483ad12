SELECT cst_id, cst_key, bdate, gen
FROM clean_customers
LEFT JOIN clean_demographics ON cid IS NOT DISTINCT FROM cst_key

SELECT prd_id, prd_key, prd_subcategory, cat, subcat, maintenance
FROM clean_products
LEFT JOIN clean_categories ON id IS NOT DISTINCT FROM prd_subcategory

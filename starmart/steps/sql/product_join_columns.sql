SELECT prd_id, prd_key FROM clean_products

SELECT row_number() OVER (
           ORDER BY prd_key, prd_start_dt, prd_id, prd_end_dt, prd_nm, prd_subcategory, cat, subcat,
                    maintenance, prd_cost, prd_line) AS product_key,
       prd_key AS product_number, prd_nm AS product_name, prd_subcategory AS category_id,
       cat AS category, subcat AS subcategory, maintenance, prd_cost AS cost,
       prd_line AS product_line, prd_start_dt AS start_date, prd_end_dt AS end_date
FROM clean_products
LEFT JOIN clean_categories ON id IS NOT DISTINCT FROM prd_subcategory

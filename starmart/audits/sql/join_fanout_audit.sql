SELECT join_name, count(matches) AS left_rows,
       count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows,
       count(*) FILTER (matches > 0 AND null_key) AS null_matched_rows,
       coalesce(max(matches), 0) AS max_matches,
       coalesce(sum(if(matches = 0, 1, matches)), 0)::BIGINT AS output_rows
FROM unnest(['demographics', 'locations', 'categories', 'customers', 'products']) j (join_name)
LEFT JOIN (
    SELECT 'demographics' AS join_name, cst_key IS NULL AS null_key,
           (SELECT count(*) FROM clean_demographics WHERE cid IS NOT DISTINCT FROM cst_key)
               AS matches
    FROM clean_customers
    UNION ALL
    SELECT 'locations', cst_key IS NULL,
           (SELECT count(*) FROM clean_locations WHERE cid IS NOT DISTINCT FROM cst_key)
    FROM clean_customers
    UNION ALL
    SELECT 'categories', prd_subcategory IS NULL,
           (SELECT count(*) FROM clean_categories WHERE id IS NOT DISTINCT FROM prd_subcategory)
    FROM clean_products
    UNION ALL
    SELECT 'customers', sls_cust_id IS NULL,
           (SELECT count(*) FROM clean_customers WHERE cst_id IS NOT DISTINCT FROM sls_cust_id)
    FROM clean_sales_corrected
    UNION ALL
    SELECT 'products', sls_prd_key IS NULL,
           (SELECT count(*) FROM clean_products WHERE prd_key IS NOT DISTINCT FROM sls_prd_key)
    FROM clean_sales_corrected
) USING (join_name)
GROUP BY join_name

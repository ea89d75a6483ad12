SELECT sls_ord_num, sls_prd_key, order_date,
       coalesce(
           (SELECT product_key FROM dim_products
            WHERE product_number = sls_prd_key AND start_date <= order_date
            ORDER BY start_date DESC, product_key DESC LIMIT 1),
           (SELECT min(product_key) FROM dim_products WHERE product_number = sls_prd_key)
       ) AS product_key
FROM dated_sales

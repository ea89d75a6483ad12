-- The fact by the corrected rules, without sales_key, whose order is free.
SELECT sls_ord_num AS order_number,
       coalesce(
           (SELECT product_key FROM dim_products
            WHERE product_number = sls_prd_key AND start_date <= order_date
            ORDER BY start_date DESC, product_key DESC LIMIT 1),
           (SELECT min(product_key) FROM dim_products WHERE product_number = sls_prd_key)
       ) AS product_key,
       customer_key, order_date, shipping_date, due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM dated_sales
JOIN dim_customers_corrected ON customer_id = sls_cust_id
WHERE sls_prd_key IN (SELECT product_number FROM dim_products)

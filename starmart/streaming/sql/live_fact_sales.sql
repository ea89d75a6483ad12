SELECT sls_ord_num AS order_number,
       coalesce(
           (SELECT product_key FROM dim_products
            WHERE product_number = sls_prd_key AND start_date <= days[1]
            ORDER BY start_date DESC, product_key DESC LIMIT 1),
           (SELECT min(product_key) FROM dim_products WHERE product_number = sls_prd_key)
       ) AS product_key,
       customer_key, days[1] AS order_date, days[2] AS shipping_date, days[3] AS due_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM (SELECT *, [CASE WHEN code BETWEEN 10000000 AND 99999999
                      THEN try_strptime(code::VARCHAR, '%Y%m%d')::DATE END
                 FOR code IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days
      FROM clean_sales)
JOIN dim_customers_corrected ON customer_id = sls_cust_id
WHERE sls_prd_key IN (SELECT product_number FROM dim_products)

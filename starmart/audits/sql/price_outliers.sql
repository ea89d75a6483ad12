SELECT sls_ord_num AS order_number, sls_prd_key AS product_number, sls_price AS price, median_price
FROM clean_sales_corrected
JOIN (SELECT sls_prd_key, list(sls_price ORDER BY sls_price)[(count(*) + 1) // 2] AS median_price
      FROM clean_sales_corrected WHERE sls_price > 0 GROUP BY sls_prd_key) USING (sls_prd_key)
WHERE sls_price > 0 AND (sls_price > 5 * median_price OR 5 * sls_price < median_price)

SELECT arrival_date, count(*) AS lines,
       count(*) FILTER (delay > 30) AS late_lines,
       max(delay)::INTEGER AS longest_delay_days,
       count(*) FILTER (customer_since > arrival_date) AS ahead_of_customer,
       count(*) FILTER (product_since > arrival_date) AS ahead_of_product,
       count(*) FILTER (customer_since IS NULL OR product_since IS NULL) AS orphaned_lines
FROM (SELECT *,
             CASE WHEN sls_order_dt BETWEEN 10000101 AND 99991231
                  THEN arrival_date - try_strptime(sls_order_dt::VARCHAR, '%Y%m%d')::DATE
             END AS delay
      FROM daily_sales)
LEFT JOIN (SELECT cst_id, min(arrival_date) AS customer_since
           FROM (FROM daily_customers
                 UNION ALL BY NAME SELECT *, DATE '1900-01-01' AS arrival_date FROM crm_cust_info)
           WHERE COLUMNS(*) IS NOT NULL
           GROUP BY ALL) ON cst_id = sls_cust_id
LEFT JOIN (SELECT nullif(trim(prd_key[7:], $whitespace), '') AS number,
                  min(arrival_date) AS product_since
           FROM (FROM daily_products
                 UNION ALL BY NAME SELECT *, DATE '1900-01-01' AS arrival_date FROM crm_prd_info)
           GROUP BY ALL) ON number = trim(sls_prd_key, $whitespace)
GROUP BY arrival_date

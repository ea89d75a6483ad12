SELECT column_name, value, count(*) AS row_count
FROM (SELECT 'gen' AS column_name, gen AS value FROM clean_demographics
      UNION ALL SELECT 'cntry', cntry FROM clean_locations
      UNION ALL SELECT 'cst_marital_status', cst_marital_status FROM clean_customers
      UNION ALL SELECT 'cst_gndr', cst_gndr FROM clean_customers
      UNION ALL SELECT 'prd_line', prd_line FROM clean_products)
GROUP BY ALL

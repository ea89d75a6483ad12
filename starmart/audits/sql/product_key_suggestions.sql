SELECT sls_prd_key, min(prd_key) AS suggestion, count(*) AS lines,
       coalesce(sum(sls_sales), 0)::DECIMAL(20, 2) AS amount
FROM (SELECT * FROM standardised_sales ANTI JOIN clean_products ON prd_key = sls_prd_key)
JOIN (SELECT DISTINCT prd_key FROM clean_products)
  ON translate(prd_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
     = translate(sls_prd_key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY sls_prd_key
HAVING count(DISTINCT prd_key) = 1

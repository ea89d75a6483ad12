SELECT nullif(trim(sls_prd_key, $whitespace), '') AS product_number,
       count(*) FILTER (verdict = 'missing') AS missing_lines,
       count(*) FILTER (verdict = 'negative') AS negative_lines,
       count(*) FILTER (verdict = 'zero') AS zero_lines,
       count(*) FILTER (verdict = 'mismatch') AS mismatch_lines,
       count(*) FILTER (verdict = 'sound') AS sound_lines
FROM (SELECT sls_prd_key,
             CASE WHEN sls_sales + sls_quantity + sls_price IS NULL THEN 'missing'
                  WHEN least(sls_sales, sls_quantity, sls_price) < 0 THEN 'negative'
                  WHEN least(sls_sales, sls_quantity, sls_price) = 0 THEN 'zero'
                  WHEN sls_sales <> sls_quantity::BIGINT * sls_price THEN 'mismatch'
                  ELSE 'sound' END AS verdict
      FROM crm_sales_details)
GROUP BY ALL

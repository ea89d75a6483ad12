SELECT gen,
       CASE trim(gen, $whitespace) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE trim(gen, $whitespace) END AS result,
       count(*) AS row_count
FROM erp_cust_az12
GROUP BY gen

SELECT nullif(trim(right(cid, 5), $whitespace), '') AS cid,
       CASE WHEN bdate <= DATE '2025-01-01' THEN bdate END AS bdate,
       CASE trim(gen, $whitespace) WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' WHEN '' THEN NULL
            ELSE trim(gen, $whitespace) END AS gen
FROM erp_cust_az12

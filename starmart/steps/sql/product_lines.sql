SELECT prd_line,
       CASE trim(prd_line, $whitespace)
            WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Sport' WHEN 'M' THEN 'Mountain'
            WHEN 'T' THEN 'Touring' ELSE trim(prd_line, $whitespace) END AS result,
       count(*) AS row_count
FROM crm_prd_info
GROUP BY prd_line

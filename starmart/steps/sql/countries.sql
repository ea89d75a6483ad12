SELECT cntry,
       CASE trim(cntry, $whitespace) WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States'
            WHEN 'DE' THEN 'Germany' ELSE trim(cntry, $whitespace) END AS result,
       count(*) AS row_count
FROM erp_loc_a101
GROUP BY cntry

SELECT nullif(trim(right(trim(cid, $whitespace), 5), $whitespace), '') AS cid,
       CASE trim(cntry, $whitespace) WHEN 'US' THEN 'United States' WHEN 'USA' THEN 'United States'
            WHEN 'DE' THEN 'Germany' WHEN '' THEN NULL ELSE trim(cntry, $whitespace) END AS cntry
FROM erp_loc_a101

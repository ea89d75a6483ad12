SELECT cntry,
       nullif(cntry, '') AS result,
       count(*) AS row_count
FROM erp_loc_a101
GROUP BY cntry

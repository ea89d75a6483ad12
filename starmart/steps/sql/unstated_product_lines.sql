SELECT prd_line,
       coalesce(prd_line, 'Other') AS result,
       count(*) AS row_count
FROM crm_prd_info
GROUP BY prd_line

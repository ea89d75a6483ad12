SELECT prd_nm,
       nullif(trim(prd_nm, $whitespace), '') AS result,
       count(*) AS row_count
FROM crm_prd_info
GROUP BY prd_nm

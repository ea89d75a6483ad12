SELECT prd_key,
       replace(left(prd_key, 5), '-', '_') AS result,
       count(*) AS row_count
FROM crm_prd_info
GROUP BY prd_key

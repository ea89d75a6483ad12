SELECT prd_start_dt,
       prd_start_dt - 1 AS result,
       count(*) AS row_count
FROM crm_prd_info
GROUP BY prd_start_dt

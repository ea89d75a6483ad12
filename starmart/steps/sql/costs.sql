SELECT prd_cost,
       CASE WHEN prd_cost >= 0 THEN prd_cost ELSE 0 END AS result,
       count(*) AS row_count
FROM crm_prd_info
GROUP BY prd_cost

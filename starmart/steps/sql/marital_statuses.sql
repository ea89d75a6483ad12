SELECT cst_marital_status,
       CASE cst_marital_status WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE cst_marital_status END AS result,
       count(*) AS row_count
FROM crm_cust_info
GROUP BY cst_marital_status

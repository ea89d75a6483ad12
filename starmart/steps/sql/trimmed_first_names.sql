SELECT cst_firstname,
       trim(cst_firstname, $whitespace) AS result,
       count(*) AS row_count
FROM crm_cust_info
GROUP BY cst_firstname

SELECT DISTINCT cst_id AS customer_id, gen AS erp_gender, cst_gndr AS crm_gender,
       if(cst_gndr IN ('Male', 'Female'), 'conflict', 'fillable') AS finding
FROM clean_customers
JOIN clean_demographics ON cid = right(cst_key, 5)
WHERE gen IN ('Male', 'Female') AND gen IS DISTINCT FROM cst_gndr

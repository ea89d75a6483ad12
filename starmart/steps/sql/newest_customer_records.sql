SELECT *
FROM crm_cust_info
QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key, cst_firstname, cst_lastname,
             cst_marital_status, cst_gndr) = 1

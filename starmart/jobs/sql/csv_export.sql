SELECT * REPLACE (
    nullif(cst_key, '') AS cst_key,
    nullif(cst_firstname, '') AS cst_firstname,
    nullif(cst_lastname, '') AS cst_lastname,
    nullif(cst_marital_status, '') AS cst_marital_status,
    nullif(cst_gndr, '') AS cst_gndr)
FROM crm_cust_info

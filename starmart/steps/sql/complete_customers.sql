SELECT * FROM crm_cust_info WHERE COLUMNS(*) IS NOT NULL

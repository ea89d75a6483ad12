-- Every complete customer record, cleaned, with its rank among the records of its id.
SELECT cst_id,
       nullif(trim(r.cst_key, $whitespace), '') AS cst_key,
       nullif(trim(r.cst_firstname, $whitespace), '') AS cst_firstname,
       nullif(trim(r.cst_lastname, $whitespace), '') AS cst_lastname,
       CASE r.cst_marital_status WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE nullif(trim(r.cst_marital_status, $whitespace), '') END AS cst_marital_status,
       CASE r.cst_gndr WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female'
            ELSE nullif(trim(r.cst_gndr, $whitespace), '') END AS cst_gndr,
       cst_create_date,
       row_number() OVER (
           PARTITION BY cst_id
           ORDER BY cst_create_date DESC, r.cst_key, r.cst_firstname, r.cst_lastname,
                    r.cst_marital_status, r.cst_gndr) AS precedence
FROM crm_cust_info r
WHERE COLUMNS(*) IS NOT NULL

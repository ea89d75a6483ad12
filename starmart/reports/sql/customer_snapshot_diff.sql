SELECT n.cst_id, if(o.cst_id IS NULL, 'added', 'changed') AS change_type,
       CASE WHEN o.cst_id IS NOT NULL THEN concat_ws(',',
           if(o.cst_key IS DISTINCT FROM n.cst_key, 'cst_key', NULL),
           if(o.cst_firstname IS DISTINCT FROM n.cst_firstname, 'cst_firstname', NULL),
           if(o.cst_lastname IS DISTINCT FROM n.cst_lastname, 'cst_lastname', NULL),
           if(o.cst_marital_status IS DISTINCT FROM n.cst_marital_status,
              'cst_marital_status', NULL),
           if(o.cst_gndr IS DISTINCT FROM n.cst_gndr, 'cst_gndr', NULL),
           if(o.cst_create_date <> n.cst_create_date, 'cst_create_date', NULL))
       END AS changed_columns
FROM clean_customers n
LEFT JOIN (SELECT * FROM complete_customer_records
           WHERE cst_create_date < DATE '2024-01-01'
           QUALIFY precedence = min(precedence) OVER (PARTITION BY cst_id)) o ON o.cst_id = n.cst_id
WHERE changed_columns IS DISTINCT FROM ''

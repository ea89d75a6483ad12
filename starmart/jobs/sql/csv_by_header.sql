SELECT file_id,
       CAST(max(value) FILTER (column_name = 'cst_id') AS BIGINT) AS cst_id,
       max(value) FILTER (column_name = 'cst_key') AS cst_key,
       max(value) FILTER (column_name = 'cst_firstname') AS cst_firstname,
       max(value) FILTER (column_name = 'cst_lastname') AS cst_lastname,
       max(value) FILTER (column_name = 'cst_marital_status') AS cst_marital_status,
       max(value) FILTER (column_name = 'cst_gndr') AS cst_gndr,
       CAST(max(value) FILTER (column_name = 'cst_create_date') AS DATE) AS cst_create_date
FROM judged_fields
JOIN extract_files USING (file_id)
JOIN load_csv_by_header USING (file_id)
WHERE binding = 'header' AND status = 'loaded' AND target_table = 'crm_cust_info'
GROUP BY file_id, line_no

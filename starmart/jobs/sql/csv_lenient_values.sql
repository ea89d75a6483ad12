SELECT file_id, line_no,
       try_cast(regexp_extract(texts[1], '^([+-]?\d+)(\.0+)?$', 1) AS BIGINT) AS cst_id,
       texts[2] AS cst_key, texts[3] AS cst_firstname, texts[4] AS cst_lastname,
       texts[5] AS cst_marital_status, texts[6] AS cst_gndr,
       CASE WHEN regexp_full_match(texts[7], '\d{4}-\d\d-\d\d') AND texts[7] >= '0001'
            THEN try_cast(texts[7] AS DATE) END AS cst_create_date,
       (texts[1] IS NOT NULL AND cst_id IS NULL)::INTEGER
           + (texts[7] IS NOT NULL AND cst_create_date IS NULL)::INTEGER AS values_lost
FROM (SELECT file_id, line_no,
             [if(text IN ('', 'None', 'NaN', 'NaT', '<NA>'), NULL, text)
              FOR text IN [trim(field, $whitespace) FOR field IN fields]] AS texts
      FROM split_records
      JOIN extract_files USING (file_id)
      WHERE line_no > 1 AND len(fields) = 7 AND target_table = 'crm_cust_info')

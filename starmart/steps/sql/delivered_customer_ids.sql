SELECT cst_id,
       try_cast(regexp_extract(cst_id, '^ *([+-]?\d+) *(\.0+)?$', 1) AS BIGINT) AS result,
       count(*) AS row_count
FROM (SELECT fields[1] AS cst_id
      FROM split_records JOIN extract_files USING (file_id)
      WHERE line_no > 1 AND len(fields) = 7 AND target_table = 'crm_cust_info')
GROUP BY cst_id

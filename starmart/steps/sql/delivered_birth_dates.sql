SELECT bdate,
       CASE WHEN regexp_full_match(bdate, ' *\d{4}-\d\d-\d\d *') AND trim(bdate) >= '0001'
            THEN try_cast(bdate AS DATE) END AS result,
       count(*) AS row_count
FROM (SELECT fields[2] AS bdate
      FROM split_records JOIN extract_files USING (file_id)
      WHERE line_no > 1 AND len(fields) = 3 AND target_table = 'erp_cust_az12')
GROUP BY bdate

SELECT sls_sales,
       nullif(try_cast(sls_sales AS DOUBLE), 'NaN'::DOUBLE) AS result,
       count(*) AS row_count
FROM (SELECT fields[7] AS sls_sales
      FROM split_records JOIN extract_files USING (file_id)
      WHERE line_no > 1 AND len(fields) = 9 AND target_table = 'crm_sales_details')
GROUP BY sls_sales

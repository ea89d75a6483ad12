SELECT target_table AS table_name, column_name, count(record) AS row_count,
       count(record) - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
       CASE WHEN kind = 'text' THEN count(*) FILTER (trim(value, $whitespace) = '')
       END AS blank_count,
       CASE WHEN kind = 'text' THEN count(*) FILTER (trim(value, $whitespace) NOT IN ('', value))
       END AS padded_count,
       CASE WHEN kind = 'text' THEN max(length(value))::INTEGER END AS max_length
FROM (SELECT *, record[place] AS value
      FROM declared_columns
      LEFT JOIN (
          SELECT 'crm_cust_info' AS target_table, [UNPACK(COLUMNS(*)::VARCHAR)] AS record
          FROM crm_cust_info
          UNION ALL SELECT 'crm_prd_info', [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_prd_info
          UNION ALL SELECT 'crm_sales_details', [UNPACK(COLUMNS(*)::VARCHAR)] FROM crm_sales_details
          UNION ALL SELECT 'erp_cust_az12', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_cust_az12
          UNION ALL SELECT 'erp_loc_a101', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_loc_a101
          UNION ALL SELECT 'erp_px_cat_g1v2', [UNPACK(COLUMNS(*)::VARCHAR)] FROM erp_px_cat_g1v2
      ) USING (target_table))
GROUP BY target_table, column_name, kind

SELECT file_id, status,
       count(*) FILTER (status = 'loaded' AND line_no > 1 AND len(fields) = column_count)
           AS rows_loaded,
       count(*) FILTER (status = 'loaded' AND line_no > 1 AND len(fields) <> column_count)
           AS rows_skipped,
       count(*) FILTER (line_no = 1 AND len(fields) <> column_count) > 0 AS header_warning
FROM (SELECT *,
             CASE WHEN header_line IS NULL THEN 'empty'
                  WHEN file_id NOT IN (SELECT file_id FROM header_bindings) THEN 'failed'
                  WHEN file_id IN (SELECT file_id FROM judged_fields
                                   WHERE binding = 'header' AND problem IS NOT NULL) THEN 'failed'
                  WHEN (SELECT bool_or(line_no = 1 AND len(fields) < column_count)
                               AND bool_or(line_no > 1 AND len(fields) = column_count)
                        FROM split_records s WHERE s.file_id = extract_files.file_id) THEN 'failed'
                  ELSE 'loaded' END AS status
      FROM extract_files)
LEFT JOIN split_records USING (file_id)
GROUP BY file_id, status

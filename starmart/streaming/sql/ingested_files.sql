SELECT file_id, target_table, count(*) FILTER (NOT is_bad) AS rows_loaded,
       count(*) FILTER (is_bad IS NULL) AS rows_wrong_width,
       count(*) FILTER (is_bad) AS rows_bad_value
FROM extract_lines
JOIN extract_files USING (file_id)
LEFT JOIN (SELECT file_id, line_no, count(problem) > 0 AS is_bad
           FROM judged_fields WHERE binding = 'position' GROUP BY ALL) USING (file_id, line_no)
WHERE target_table IN (SELECT target_table FROM declared_columns)
GROUP BY ALL

SELECT file_id, target_table, if(sound, 'loaded', 'failed') AS status,
       (SELECT count(*) FROM extract_lines l WHERE sound AND l.file_id = f.file_id) AS rows_loaded
FROM (SELECT *,
             header_line IS NOT NULL
             AND target_table IN (SELECT target_table FROM declared_columns)
             AND file_id NOT IN (
                 SELECT file_id
                 FROM judged_fields
                 WHERE binding = 'position' AND problem IS NOT NULL
                 UNION ALL
                 SELECT file_id
                 FROM split_records
                 JOIN extract_files USING (file_id)
                 JOIN declared_columns USING (target_table)
                 WHERE line_no > 1 AND len(fields) <> width) AS sound
      FROM extract_files) f

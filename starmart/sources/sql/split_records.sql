-- The fields of every record of a listed file, and as line 1 those of its header.
SELECT file_id, line_no, line_text,
       CASE WHEN line_text = '' THEN [] ELSE [
           CASE WHEN field LIKE '"%'
                THEN replace(regexp_extract(field, '(?s)^"((?:[^"]|"")*)"?(.*)', 1), '""', '"')
                     || regexp_extract(field, '(?s)^"((?:[^"]|"")*)"?(.*)', 2)
                ELSE field END
           FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
       ] END AS fields
FROM (SELECT file_id, line_no, line_text FROM extract_lines SEMI JOIN extract_files USING (file_id)
      UNION ALL
      SELECT file_id, 1, header_line FROM extract_files WHERE header_line IS NOT NULL)

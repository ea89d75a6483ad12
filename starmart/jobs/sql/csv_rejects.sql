SELECT file_id, line_no, file_name, column_count AS expected_fields,
       len(fields)::INTEGER AS found_fields, line_text
FROM split_records
JOIN extract_files USING (file_id)
WHERE line_no > 1 AND len(fields) <> column_count

SELECT file_id, line_no, column_name, value, problem
FROM judged_fields
WHERE binding = 'position' AND problem IS NOT NULL

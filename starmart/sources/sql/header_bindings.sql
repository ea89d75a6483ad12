-- Where each column is, for the files whose header names every column of their target once.
SELECT file_id, column_name, kind, list_position(names, column_name) AS place
FROM (SELECT file_id, target_table,
             [lower(trim(n, $whitespace)) FOR n IN fields[:greatest(column_count, 0)]] AS names
      FROM split_records JOIN extract_files USING (file_id)
      WHERE line_no = 1)
JOIN declared_columns USING (target_table)
WHERE len(names) = width
QUALIFY bool_and(list_contains(names, column_name)) OVER (PARTITION BY file_id)

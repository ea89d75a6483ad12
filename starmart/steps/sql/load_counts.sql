SELECT target_table, sum(rows_loaded)::BIGINT AS rows_loaded,
       sum(rows_skipped)::BIGINT AS rows_skipped
FROM load_csv_by_header
JOIN extract_files USING (file_id)
GROUP BY target_table

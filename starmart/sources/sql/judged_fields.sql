-- Each field of each record of the right width, bound by position and again by header, with what
-- keeps it from converting.
SELECT *,
       CASE WHEN value IS NULL THEN NULL
            WHEN kind = 'text' THEN if(length(value) <= 50, NULL, 'too_long')
            WHEN kind = 'date' THEN if(
                regexp_full_match(value, ' *\d{4}-\d\d-\d\d *')
                AND try_cast(value AS DATE) >= DATE '0001-01-01', NULL, 'bad_date')
            WHEN kind = 'money' THEN if(
                regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+) *')
                AND abs(try_cast(value AS DECIMAL(30, 2))) < 100000000, NULL, 'bad_decimal')
            ELSE if(
                regexp_full_match(value, ' *[+-]?\d+ *')
                AND if(kind = 'int', try_cast(value AS INTEGER), try_cast(value AS BIGINT))
                    IS NOT NULL, NULL, 'bad_integer')
       END AS problem
FROM (SELECT 'position' AS binding, file_id, line_no, column_name, kind,
             nullif(fields[place], '') AS value
      FROM split_records
      JOIN extract_files USING (file_id)
      JOIN declared_columns USING (target_table)
      WHERE line_no > 1 AND len(fields) = width
      UNION ALL
      SELECT 'header', file_id, line_no, column_name, kind,
             nullif(trim(fields[place], $whitespace), '')
      FROM split_records
      JOIN extract_files USING (file_id)
      JOIN header_bindings USING (file_id)
      WHERE line_no > 1 AND len(fields) = column_count)

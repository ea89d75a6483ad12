SELECT table_name, column_name, (null_count + coalesce(blank_count, 0)) / nullif(row_count, 0)
           AS stored_share,
       delivered_share,
       coalesce(abs(delivered_share - stored_share) > 0.05, delivered_share IS NULL) AS has_drifted
FROM column_profile
LEFT JOIN (
    SELECT target_table AS table_name, column_name,
           avg((coalesce(trim(value, $whitespace), '') = '')::INTEGER) AS delivered_share
    FROM judged_fields
    JOIN load_raw_layer USING (file_id)
    WHERE binding = 'position' AND status = 'loaded'
    GROUP BY ALL
) USING (table_name, column_name)

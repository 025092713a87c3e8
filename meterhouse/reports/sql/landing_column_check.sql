WITH compared AS (
    SELECT file_id, file_type,
           [name FOR name IN expected IF NOT list_contains(given, name)] AS missing_columns,
           [name FOR name IN given IF NOT list_contains(expected, name)] AS extra_columns
    FROM (
        SELECT *, coalesce(column_names, []) AS given,
               (SELECT list(column_name) FROM (DESCRIBE raw_taxi_trips)) AS expected
        FROM landing_files
    )
)
SELECT file_id,
       CASE WHEN file_type NOT IN ('parquet', 'csv') THEN 'unsupported format'
            WHEN len(missing_columns) > 0 THEN 'missing columns'
            ELSE 'ok' END AS verdict,
       missing_columns, extra_columns,
       (SELECT count(*) FROM landed_trips WHERE file_id = c.file_id)
           + (SELECT count(*) FROM trip_csv_lines WHERE file_id = c.file_id AND line_text <> '')
           AS row_count
FROM compared c

WITH cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (file_id))::VARCHAR FROM records WHERE file_id IS NULL)
    ON COLUMNS(*) INTO NAME column_name VALUE cell
),
typed AS (
    SELECT column_name, cell, column_type IN ('DOUBLE', 'INTEGER') AS is_number,
           if(is_number, try_cast(cell AS DOUBLE) + 0, NULL) AS number,
           if(column_type = 'TIMESTAMP', try_cast(cell AS TIMESTAMP), NULL) AS moment
    FROM (DESCRIBE raw_taxi_trips)
    LEFT JOIN cells USING (column_name)
)
SELECT column_name, (SELECT count(*) FROM raw_taxi_trips) - count(cell) AS missing_count,
       if(is_number, count(DISTINCT number), count(DISTINCT cell)) AS distinct_count,
       if(is_number, count(*) FILTER (number < 0), NULL) AS negative_count,
       min(number) AS min_value, max(number) AS max_value,
       min(moment) AS min_time, max(moment) AS max_time
FROM typed
GROUP BY column_name, is_number

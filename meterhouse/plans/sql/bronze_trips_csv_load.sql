WITH expected AS (SELECT column_name AS name, column_type AS kind FROM (DESCRIBE raw_taxi_trips)),
places AS (
    SELECT file_id, name, kind, list_position(column_names, name) AS place
    FROM landing_files
    JOIN expected ON list_contains(column_names, name)
    WHERE file_type = 'csv'
    QUALIFY count(*) OVER (PARTITION BY file_id) = 20
),
split AS (
    SELECT line_id, file_id, len(column_names) AS width, [
        if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS cells
    FROM trip_csv_lines
    JOIN landing_files USING (file_id)
    WHERE line_text <> ''
),
checked AS (
    SELECT line_id, file_id, name,
           if(cells[place] IN (
               '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
               '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
           ), NULL, cells[place]) AS cell,
           len(cells) > width OR cell IS NOT NULL AND NOT coalesce(CASE kind
               WHEN 'VARCHAR' THEN length(cell) <= 5
               WHEN 'DOUBLE' THEN NOT isnan(try_cast(cell AS DOUBLE))
               WHEN 'INTEGER' THEN try_cast(cell AS DOUBLE) = try_cast(cell AS INT)
               ELSE try_cast(cell AS TIMESTAMP) IS NOT NULL
                    AND cell SIMILAR TO '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?'
           END, false) AS faulty
    FROM split
    JOIN places USING (file_id)
),
kept AS (
    SELECT file_id, map_from_entries(list((name, cell))) AS record
    FROM checked
    WHERE file_id NOT IN (SELECT file_id FROM checked WHERE faulty)
    GROUP BY file_id, line_id
)
SELECT file_id,
       try_cast(record['VendorID'] AS DOUBLE) AS VendorID,
       try_cast(record['tpep_pickup_datetime'] AS TIMESTAMP) AS tpep_pickup_datetime,
       try_cast(record['tpep_dropoff_datetime'] AS TIMESTAMP) AS tpep_dropoff_datetime,
       try_cast(record['passenger_count'] AS DOUBLE) AS passenger_count,
       try_cast(record['trip_distance'] AS DOUBLE) AS trip_distance,
       try_cast(record['RatecodeID'] AS DOUBLE) AS RatecodeID,
       try_cast(record['store_and_fwd_flag'] AS VARCHAR) AS store_and_fwd_flag,
       try_cast(record['PULocationID'] AS INT) AS PULocationID,
       try_cast(record['DOLocationID'] AS INT) AS DOLocationID,
       try_cast(record['payment_type'] AS DOUBLE) AS payment_type,
       try_cast(record['fare_amount'] AS DOUBLE) AS fare_amount,
       try_cast(record['extra'] AS DOUBLE) AS extra,
       try_cast(record['mta_tax'] AS DOUBLE) AS mta_tax,
       try_cast(record['tip_amount'] AS DOUBLE) AS tip_amount,
       try_cast(record['tolls_amount'] AS DOUBLE) AS tolls_amount,
       try_cast(record['improvement_surcharge'] AS DOUBLE) AS improvement_surcharge,
       try_cast(record['total_amount'] AS DOUBLE) AS total_amount,
       try_cast(record['congestion_surcharge'] AS DOUBLE) AS congestion_surcharge,
       try_cast(record['Airport_fee'] AS DOUBLE) AS Airport_fee,
       try_cast(record['cbd_congestion_fee'] AS DOUBLE) AS cbd_congestion_fee
FROM kept

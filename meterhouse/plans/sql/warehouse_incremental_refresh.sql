WITH firsts AS (
    SELECT *
    FROM landing_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) = 1
),
complete_parquet AS (
    SELECT file_id
    FROM firsts, (SELECT list(column_name) AS expected FROM (DESCRIBE raw_taxi_trips))
    WHERE file_type = 'parquet' AND list_has_all(column_names, expected)
),
bronze AS (
    SELECT * FROM records WHERE file_id IS NULL OR file_id IN (FROM complete_parquet)
    UNION ALL BY NAME
    SELECT * FROM ($bronze_trips_csv_load) WHERE file_id IN (SELECT file_id FROM firsts)
),
judged AS (
    SELECT tpep_pickup_datetime::DATE AS pickup_date, total_amount,
           coalesce(
               tpep_dropoff_datetime >= tpep_pickup_datetime
               AND PULocationID IN (SELECT location_id FROM zones)
               AND DOLocationID IN (SELECT location_id FROM zones)
               AND passenger_count > 0 AND trip_distance >= 0 AND fare_amount >= 0
               AND tip_amount >= 0 AND total_amount >= 0,
               false
           ) AS is_valid
    FROM bronze
)
SELECT pickup_date, count(*) AS raw_trips, count(*) FILTER (is_valid) AS clean_trips,
       count(*) FILTER (NOT is_valid) AS rejected_trips, clean_trips AS mart_trips,
       round(coalesce(sum(total_amount::DECIMAL(24, 6)) FILTER (is_valid), 0), 2)::DECIMAL(12, 2)
           AS total_revenue
FROM judged
GROUP BY pickup_date

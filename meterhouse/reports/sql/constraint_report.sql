WITH of_zones AS (
    SELECT count(*) AS rows_checked,
           count(*) - count(LocationID) AS zone_id_present,
           (SELECT count(LocationID) FROM (
               SELECT LocationID FROM raw_taxi_zones GROUP BY ALL HAVING count(*) > 1
           )) AS zone_id_unique,
           count(*) FILTER (length(Borough) > 100) AS borough_length,
           count(*) FILTER (length("Zone") > 255) AS zone_length,
           count(*) FILTER (length(service_zone) > 100) AS service_zone_length
    FROM raw_taxi_zones
),
of_trips AS (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (length(store_and_fwd_flag) > 5) AS flag_length,
           count(*) - count(pickup_datetime) AS pickup_present,
           count(*) - count(dropoff_datetime) AS dropoff_present,
           count(pickup_location_id) - count(a.location_id) AS pickup_location_known,
           count(dropoff_location_id) - count(b.location_id) AS dropoff_location_known,
           count(*) FILTER (passenger_count < 0) AS passenger_count_min,
           count(*) FILTER (trip_distance < 0) AS trip_distance_min,
           count(*) FILTER (fare_amount < 0) AS fare_amount_min,
           count(*) FILTER (tip_amount < 0) AS tip_amount_min,
           count(*) FILTER (total_amount < 0) AS total_amount_min
    FROM monthly
    LEFT JOIN zones a ON a.location_id = pickup_location_id
    LEFT JOIN zones b ON b.location_id = dropoff_location_id
)
SELECT constraint_name, rows_checked, violations
FROM (
    UNPIVOT (FROM of_zones UNION ALL BY NAME FROM of_trips)
    ON COLUMNS(* EXCLUDE (rows_checked)) INTO NAME constraint_name VALUE violations
)

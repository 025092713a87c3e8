SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       total_amount, fare_amount, tip_amount, trip_distance, count(*) OVER w AS copies,
       count(DISTINCT [total_amount, fare_amount, tip_amount, trip_distance]) OVER w AS versions
FROM trips
WINDOW w AS (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime,
                 pickup_location_id, dropoff_location_id
)
QUALIFY row_number() OVER (
    w ORDER BY total_amount DESC, fare_amount DESC, tip_amount DESC, trip_distance DESC
) = 1

SELECT row_number() OVER (
           ORDER BY pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
                    total_amount
       ) AS trip_id,
       pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, total_amount
FROM trips

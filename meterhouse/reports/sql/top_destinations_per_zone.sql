SELECT pickup_location_id, time_period,
       row_number() OVER (w ORDER BY count(*) DESC, dropoff_location_id)::INT AS place,
       dropoff_location_id, count(*) AS total_trip, count(*) / sum(count(*)) OVER w AS trip_share
FROM trips
GROUP BY pickup_location_id, time_period, dropoff_location_id
WINDOW w AS (PARTITION BY pickup_location_id, time_period)
QUALIFY place <= 5

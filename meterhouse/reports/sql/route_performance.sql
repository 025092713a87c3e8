SELECT pickup_location_id, dropoff_location_id, count(*) AS total_trip,
       sum(total_amount) AS total_revenue, avg(trip_distance) AS average_distance,
       quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
       quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes
FROM trips
GROUP BY ALL

SELECT service_zone, is_weekend, time_period, count(*) AS total_trip,
       sum(total_amount) AS total_revenue, avg(fare_amount) AS average_fare,
       avg(trip_distance) AS average_distance, avg(trip_duration_minutes) AS average_duration
FROM trips
GROUP BY ALL

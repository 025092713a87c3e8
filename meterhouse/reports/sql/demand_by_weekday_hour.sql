SELECT pickup_location_id, pickup_day_name, pickup_hour, count(*) AS total_trip,
       sum(passenger_count)::BIGINT AS total_passengers,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_location_id) AS zone_share
FROM trips
GROUP BY pickup_location_id, pickup_day_name, pickup_hour

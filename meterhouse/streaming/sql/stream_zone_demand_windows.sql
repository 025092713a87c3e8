SELECT pickup_location_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS total_trip, sum(total_amount) AS total_revenue
FROM (
    SELECT pickup_location_id, total_amount,
           time_bucket(INTERVAL 15 MINUTE, pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM trips
)
GROUP BY ALL

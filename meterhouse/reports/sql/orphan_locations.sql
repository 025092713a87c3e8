SELECT trip_end, location_id, count(*) AS total_trip,
       min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (
    SELECT pickup_datetime, unnest(['pickup', 'dropoff']) AS trip_end,
           unnest([pickup_location_id, dropoff_location_id]) AS location_id
    FROM monthly
)
ANTI JOIN zones USING (location_id)
WHERE location_id IS NOT NULL
GROUP BY ALL

WITH marked AS (
    SELECT pickup_location_id, pickup_datetime,
           pickup_datetime > INTERVAL 30 MINUTE + lag(pickup_datetime) OVER (
               PARTITION BY pickup_location_id ORDER BY pickup_datetime
           ) AS breaks
    FROM trips
),
numbered AS (
    SELECT *,
           count(*) FILTER (breaks) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime)
               AS spell
    FROM marked
)
SELECT pickup_location_id, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, count(*) AS total_trip
FROM numbered
GROUP BY pickup_location_id, spell

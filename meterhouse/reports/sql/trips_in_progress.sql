WITH near AS (
    SELECT pickup_borough, pickup_datetime,
           unnest(range(
               greatest(date_trunc('minute', pickup_datetime), TIMESTAMP '2026-01-01'),
               least(dropoff_datetime, TIMESTAMP '2026-02-01'),
               INTERVAL 1 MINUTE
           )) AS moment
    FROM trips
)
SELECT pickup_borough, moment, count(*) AS active_trips
FROM near
WHERE moment >= pickup_datetime
GROUP BY ALL

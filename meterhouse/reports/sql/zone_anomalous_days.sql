WITH days AS (SELECT pickup_location_id, pickup_date, count(*) AS x FROM trips GROUP BY ALL),
stats AS (
    SELECT pickup_location_id, count(*) AS n, sum(x) AS s, sum(x * x) AS q,
           avg(x) AS average_trip, stddev_samp(x) AS stddev_trip
    FROM days
    GROUP BY ALL
)
SELECT pickup_location_id, pickup_date, x AS total_trip, average_trip, stddev_trip,
       if(n * x > s, 'high', 'low') AS direction
FROM days
JOIN stats USING (pickup_location_id)
WHERE (n * x - s) * (n * x - s) * (n - 1) > 4 * n * (n * q - s * s)

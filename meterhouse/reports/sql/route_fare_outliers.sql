WITH fares AS (
    SELECT pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, fare_amount,
           avg(fare_amount) OVER w AS route_mean, stddev_samp(fare_amount) OVER w AS route_stddev,
           (exact_fare * 1000000)::HUGEINT AS x,
           count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q
    FROM trips
    WINDOW w AS (PARTITION BY pickup_location_id, dropoff_location_id)
)
SELECT * EXCLUDE (x, n, s, q)
FROM fares
WHERE (n * x - s) * (n * x - s) > 4 * n * (n * q - s * s) // nullif(n - 1, 0)

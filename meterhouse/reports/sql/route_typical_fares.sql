WITH RECURSIVE kept(a, b, pass, fare, x) AS (
    SELECT pickup_location_id, dropoff_location_id, 0, fare_amount, (exact_fare * 1000000)::HUGEINT
    FROM trips
    UNION ALL
    SELECT a, b, pass + 1, fare, x
    FROM (
        SELECT *, (n * x - s) * (n * x - s) > 9 * n * (n * q - s * s) // nullif(n - 1, 0) AS outlying
        FROM (
            SELECT *, count(*) OVER w AS n, sum(x) OVER w AS s, sum(x * x) OVER w AS q
            FROM kept
            WINDOW w AS (PARTITION BY a, b)
        )
        QUALIFY bool_or(outlying) OVER (PARTITION BY a, b)
    )
    WHERE NOT outlying
)
SELECT a AS pickup_location_id, b AS dropoff_location_id,
       max(count(*)) OVER (PARTITION BY a, b) AS total_trip, count(*) AS kept_trips,
       pass AS rounds, avg(fare) AS typical_fare, max(fare) AS highest_fare
FROM kept
GROUP BY a, b, pass
QUALIFY pass = max(pass) OVER (PARTITION BY a, b)

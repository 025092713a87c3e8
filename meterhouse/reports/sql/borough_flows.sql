WITH flows AS (
    SELECT pickup_borough, dropoff_borough, count(*) AS total_trip,
           sum(total_amount) AS total_revenue
    FROM trips
    GROUP BY ALL
)
SELECT f.*, f.total_trip / sum(f.total_trip) OVER (PARTITION BY f.pickup_borough) AS origin_share,
       coalesce(back.total_trip, 0) AS reverse_trips
FROM flows f
LEFT JOIN flows back
    ON back.pickup_borough IS NOT DISTINCT FROM f.dropoff_borough
   AND back.dropoff_borough IS NOT DISTINCT FROM f.pickup_borough

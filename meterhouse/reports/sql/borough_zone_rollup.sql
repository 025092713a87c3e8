SELECT CASE grouping(pickup_borough, pickup_location_id)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'city' END AS grain,
       pickup_borough AS borough, pickup_location_id AS location_id,
       count(*) AS total_pickup_trip, sum(total_amount) AS total_revenue,
       avg(tip_amount) AS average_tip, count(DISTINCT dropoff_location_id) AS destinations
FROM trips
GROUP BY ROLLUP (pickup_borough, pickup_location_id)
HAVING count(*) > 0

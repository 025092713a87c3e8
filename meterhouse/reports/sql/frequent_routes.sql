SELECT pickup_location_id, dropoff_location_id, count(*) AS estimated_trips,
       (SELECT count(*) FROM trips) AS valid_trips
FROM trips
GROUP BY pickup_location_id, dropoff_location_id
HAVING count(*) >= 0.0015::DOUBLE * (SELECT count(*) FROM trips)

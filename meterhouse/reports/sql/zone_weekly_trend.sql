WITH calendar AS (
    SELECT location_id, DATE '2026-01-01' + unnest(range(31))::INT AS pickup_date FROM zones
),
days AS (
    SELECT c.*, count(t.micros) AS total_trip
    FROM calendar c
    LEFT JOIN trips t ON t.pickup_location_id = c.location_id AND t.pickup_date = c.pickup_date
    GROUP BY ALL
)
SELECT *, avg(total_trip) OVER (w ROWS 6 PRECEDING) AS moving_average,
       total_trip - lag(total_trip, 7) OVER w AS week_change
FROM days
WINDOW w AS (PARTITION BY location_id ORDER BY pickup_date)

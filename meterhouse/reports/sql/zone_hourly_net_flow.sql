WITH ends(location_id, moment, inflow) AS (
    SELECT pickup_location_id, pickup_datetime, -1 FROM trips
    UNION ALL
    SELECT dropoff_location_id, dropoff_datetime, 1 FROM trips
),
hours AS (
    SELECT location_id, date_trunc('hour', moment) AS hour_start,
           count(*) FILTER (inflow < 0) AS pickups, count(*) FILTER (inflow > 0) AS dropoffs,
           sum(inflow)::BIGINT AS net_inflow
    FROM ends
    GROUP BY ALL
)
SELECT *,
       sum(net_inflow) OVER (PARTITION BY location_id, hour_start::DATE ORDER BY hour_start)::BIGINT
           AS day_balance
FROM hours

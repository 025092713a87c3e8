SELECT pickup_datetime, pickup_location_id, round(exact_total, 2)::DECIMAL(18, 2) AS revenue,
       sum(revenue) OVER (ORDER BY pickup_datetime)::DECIMAL(22, 2) AS city_running_revenue,
       sum(revenue) OVER (PARTITION BY pickup_location_id ORDER BY pickup_datetime)::DECIMAL(22, 2)
           AS zone_running_revenue
FROM trips

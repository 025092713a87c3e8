SELECT pickup_borough, payment_type_label, count(*) AS total_trip,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_borough) AS trip_share,
       sum(total_amount) AS total_revenue, avg((tip_amount > 0)::INT) AS tipped_share,
       sum(tip_amount) / nullif(sum(fare_amount), 0) AS tip_rate
FROM trips
GROUP BY pickup_borough, payment_type_label

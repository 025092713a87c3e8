-- All columns but trip_id, which may number the rows in any order.
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
       passenger_count, trip_distance, fare_amount, tip_amount, total_amount, payment_type_label,
       pickup_date, pickup_hour, pickup_day_name, is_weekend, time_period, trip_duration_minutes
FROM trips

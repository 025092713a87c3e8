WITH firsts AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           total_amount, file_id
    FROM delivered
    JOIN landing_files USING (file_id)
    WHERE error_type IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime,
                     pickup_location_id, dropoff_location_id
        ORDER BY arrived_at, file_id, total_amount
    ) = 1
)
-- All columns but trip_id, which may number the rows in any order.
SELECT *
FROM firsts f
WHERE NOT EXISTS (
    SELECT 1
    FROM trips t
    WHERE t.vendor_id IS NOT DISTINCT FROM f.vendor_id
      AND t.pickup_datetime = f.pickup_datetime AND t.dropoff_datetime = f.dropoff_datetime
      AND t.pickup_location_id = f.pickup_location_id
      AND t.dropoff_location_id = f.dropoff_location_id
)

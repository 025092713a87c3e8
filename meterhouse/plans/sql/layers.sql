-- The relations that all other statements build on.
WITH zones AS (
    SELECT LocationID AS location_id, Borough AS borough, "Zone" AS "zone", service_zone
    FROM raw_taxi_zones
    WHERE LocationID IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY LocationID
        ORDER BY Borough NULLS FIRST, "Zone" NULLS FIRST, service_zone NULLS FIRST
    ) = 1
),
-- The monthly file's rows have no file_id.
records AS NOT MATERIALIZED (
    SELECT file_id, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID,
           nullif(store_and_fwd_flag, '') AS store_and_fwd_flag,
           if(isnan(VendorID), NULL, VendorID) AS VendorID,
           if(isnan(passenger_count), NULL, passenger_count) AS passenger_count,
           if(isnan(trip_distance), NULL, trip_distance) AS trip_distance,
           if(isnan(RatecodeID), NULL, RatecodeID) AS RatecodeID,
           if(isnan(payment_type), NULL, payment_type) AS payment_type,
           if(isnan(fare_amount), NULL, fare_amount) AS fare_amount,
           if(isnan(extra), NULL, extra) AS extra,
           if(isnan(mta_tax), NULL, mta_tax) AS mta_tax,
           if(isnan(tip_amount), NULL, tip_amount) AS tip_amount,
           if(isnan(tolls_amount), NULL, tolls_amount) AS tolls_amount,
           if(isnan(improvement_surcharge), NULL, improvement_surcharge) AS improvement_surcharge,
           if(isnan(total_amount), NULL, total_amount) AS total_amount,
           if(isnan(congestion_surcharge), NULL, congestion_surcharge) AS congestion_surcharge,
           if(isnan(Airport_fee), NULL, Airport_fee) AS Airport_fee,
           if(isnan(cbd_congestion_fee), NULL, cbd_congestion_fee) AS cbd_congestion_fee
    FROM (SELECT * FROM raw_taxi_trips UNION ALL BY NAME SELECT * FROM landed_trips)
),
described AS NOT MATERIALIZED (
    SELECT *,
           round_even(VendorID, 0)::INT AS vendor_id,
           tpep_pickup_datetime AS pickup_datetime,
           tpep_dropoff_datetime AS dropoff_datetime,
           PULocationID AS pickup_location_id,
           DOLocationID AS dropoff_location_id,
           pickup_datetime::DATE AS pickup_date,
           hour(pickup_datetime)::INT AS pickup_hour,
           dayname(pickup_datetime) AS pickup_day_name,
           pickup_day_name IN ('Saturday', 'Sunday') AS is_weekend,
           CASE WHEN pickup_hour NOT BETWEEN 5 AND 20 THEN 'Night'
                WHEN pickup_hour < 12 THEN 'Morning'
                WHEN pickup_hour < 17 THEN 'Afternoon'
                ELSE 'Evening' END AS time_period,
           coalesce(MAP {
               1: 'Credit Card', 2: 'Cash', 3: 'No Charge', 4: 'Dispute', 6: 'Voided Trip'
           }[try_cast(round_even(payment_type, 0) AS INT)], 'Unknown') AS payment_type_label,
           epoch_us(dropoff_datetime) - epoch_us(pickup_datetime) AS micros,
           micros / 6e7 AS trip_duration_minutes,
           total_amount::DECIMAL(24, 6) AS exact_total,
           fare_amount::DECIMAL(24, 6) AS exact_fare,
           tip_amount::DECIMAL(24, 6) AS exact_tip,
           trip_distance::DECIMAL(24, 6) AS exact_distance,
           concat_ws('|',
               if(micros IS NULL, 'Null Datetime', NULL),
               if(micros < 0, 'Invalid Datetime Order', NULL),
               if(PULocationID::BIGINT + DOLocationID IS NULL, 'Null LocationID', NULL),
               if(orphan, 'Orphan LocationID', NULL),
               if(passenger_count + trip_distance + fare_amount + tip_amount + total_amount IS NULL,
                  'Null Metric Value', NULL),
               if(passenger_count <= 0, 'Invalid Passenger Count', NULL),
               if(fare_amount < 0, 'Negative Fare Amount', NULL),
               if(trip_distance < 0, 'Negative Trip Distance', NULL),
               if(total_amount < 0, 'Negative Total Amount', NULL),
               if(tip_amount < 0, 'Negative Tip Amount', NULL)
           ) AS broken_rules,
           nullif(split_part(broken_rules, '|', 1), '') AS error_type
    FROM (
        SELECT *,
               (PULocationID IS NOT NULL AND PULocationID NOT IN (SELECT location_id FROM zones))
               OR (DOLocationID IS NOT NULL AND DOLocationID NOT IN (SELECT location_id FROM zones))
                   AS orphan
        FROM records
    )
),
monthly AS NOT MATERIALIZED (SELECT * FROM described WHERE file_id IS NULL),
delivered AS NOT MATERIALIZED (SELECT * FROM described WHERE file_id IS NOT NULL),
trips AS NOT MATERIALIZED (
    SELECT m.* REPLACE (round_even(passenger_count, 0)::INT AS passenger_count),
           a.borough AS pickup_borough, a."zone" AS pickup_zone, a.service_zone,
           b.borough AS dropoff_borough, b."zone" AS dropoff_zone
    FROM monthly m
    JOIN zones a ON a.location_id = pickup_location_id
    JOIN zones b ON b.location_id = dropoff_location_id
    WHERE error_type IS NULL
),
-- Parquet deliveries, numbered within their file name from the first and from the last.
deliveries AS NOT MATERIALIZED (
    SELECT *,
           row_number() OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) AS nth,
           count(*) OVER (PARTITION BY file_name) AS sent
    FROM landing_files
    WHERE file_type = 'parquet'
),
-- The mart without and with the trips of first deliveries. Means are rounded by integer division.
marts AS NOT MATERIALIZED (
    SELECT with_late, pickup_date, count(*) AS total_trip, count(file_id) AS late_trips,
           round(sum(exact_total), 2)::DECIMAL(12, 2) AS total_revenue,
           ((floor(200 * sum(exact_fare))::BIGINT + count(*)) // (2 * count(*)) * 0.01)
               ::DECIMAL(10, 2) AS average_fare,
           ((floor(200 * sum(exact_distance))::BIGINT + count(*)) // (2 * count(*)) * 0.01)
               ::DECIMAL(10, 2) AS average_distance,
           (((sum(micros) // 300000)::BIGINT + count(*)) // (2 * count(*)) * 0.01)
               ::DECIMAL(10, 2) AS average_duration
    FROM (
        SELECT *, unnest(if(file_id IS NULL, [false, true], [true])) AS with_late
        FROM described
        WHERE error_type IS NULL
          AND (file_id IS NULL OR file_id IN (SELECT file_id FROM deliveries WHERE nth = 1))
    )
    GROUP BY with_late, pickup_date
),
daily AS NOT MATERIALIZED (SELECT * EXCLUDE (with_late, late_trips) FROM marts WHERE NOT with_late),
zone_figures AS NOT MATERIALIZED (
    SELECT z.location_id, z.borough, z."zone",
           count(t.micros) AS total_pickup_trip,
           (SELECT count(*) FROM trips WHERE dropoff_location_id = z.location_id)
               AS total_dropoff_trip,
           coalesce(sum(exact_total), 0) AS exact_revenue,
           coalesce(sum(exact_tip), 0) AS exact_tips,
           coalesce(avg(fare_amount), 0) AS average_fare,
           coalesce(avg(exact_tip), 0) AS average_tip
    FROM zones z
    LEFT JOIN trips t ON t.pickup_location_id = z.location_id
    GROUP BY z.location_id, z.borough, z."zone"
)

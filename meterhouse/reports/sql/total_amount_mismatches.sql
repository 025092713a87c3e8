WITH gaps AS (
    SELECT vendor_id, round(exact_total, 2) - list_sum([
        round(charge::DECIMAL(24, 6), 2)
        FOR charge IN [fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                       congestion_surcharge, Airport_fee, cbd_congestion_fee]
    ]) AS gap
    FROM trips
)
SELECT vendor_id, gap::DECIMAL(18, 2) AS difference, count(*) AS total_trip,
       count(*) / sum(count(*)) OVER (PARTITION BY vendor_id) AS vendor_share
FROM gaps
GROUP BY vendor_id, gap
QUALIFY gap <> 0

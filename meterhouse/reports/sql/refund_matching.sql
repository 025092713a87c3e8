WITH matched AS (
    SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           abs(round(exact_total, 2))::DECIMAL(18, 2) AS amount,
           count(*) FILTER (exact_total < 0) AS refunds,
           count(*) FILTER (error_type IS NULL) AS valid_charges
    FROM monthly
    WHERE micros + pickup_location_id + dropoff_location_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, (amount * least(refunds, valid_charges))::DECIMAL(18, 2) AS reversed_revenue
FROM matched
WHERE refunds > 0 AND amount > 0

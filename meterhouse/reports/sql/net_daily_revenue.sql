WITH bills AS (
    SELECT (coalesce(vendor_id::VARCHAR, ''), pickup_datetime, dropoff_datetime,
            pickup_location_id, dropoff_location_id) AS journey,
           pickup_date, error_type, round(exact_total, 2) AS amount
    FROM monthly
),
charges AS (
    SELECT journey, pickup_date, sum(amount) AS billed, max(amount) AS due
    FROM bills
    WHERE error_type IS NULL
    GROUP BY ALL
),
refunds AS (SELECT journey, max(-amount) AS refund FROM bills WHERE amount < 0 GROUP BY ALL)
SELECT pickup_date, sum(billed)::DECIMAL(18, 2) AS billed_revenue,
       sum(billed - due)::DECIMAL(18, 2) AS repeated_revenue,
       sum(least(due, coalesce(refund, 0)))::DECIMAL(18, 2) AS refunded_revenue,
       sum(greatest(due - coalesce(refund, 0), 0))::DECIMAL(18, 2) AS net_revenue
FROM charges
LEFT JOIN refunds USING (journey)
GROUP BY pickup_date

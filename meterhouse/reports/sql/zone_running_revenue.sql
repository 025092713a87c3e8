WITH days AS (
    SELECT pickup_location_id, pickup_date, round(sum(exact_total), 2)::DECIMAL(18, 2) AS revenue
    FROM trips
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER w)::DECIMAL(18, 2) AS running_revenue,
       lag(pickup_date) OVER w AS previous_date,
       (revenue - lag(revenue) OVER w)::DECIMAL(18, 2) AS revenue_change
FROM days
WINDOW w AS (PARTITION BY pickup_location_id ORDER BY pickup_date)

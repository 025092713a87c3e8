WITH arrivals AS (
    SELECT pickup_date, (arrived_at::DATE - pickup_date)::INT AS days_late, count(*) AS total_trip,
           count(DISTINCT file_id) AS files
    FROM delivered
    JOIN landing_files USING (file_id)
    WHERE pickup_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(total_trip) OVER (w ORDER BY days_late) / sum(total_trip) OVER w AS arrived_share
FROM arrivals
WINDOW w AS (PARTITION BY pickup_date)

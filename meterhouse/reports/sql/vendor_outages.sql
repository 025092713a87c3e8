WITH hours AS (
    SELECT vendor_id, date_trunc('hour', pickup_datetime) AS hour_start, count(error_type) AS rejects
    FROM monthly
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 5 AND 2 * rejects > count(*)
),
runs AS (
    SELECT *,
           hour_start - to_hours(row_number() OVER (PARTITION BY vendor_id ORDER BY hour_start)) AS run
    FROM hours
)
SELECT vendor_id, min(hour_start) AS started_at, max(hour_start) + INTERVAL 1 HOUR AS ended_at,
       sum(rejects)::BIGINT AS rejected_trips
FROM runs
GROUP BY vendor_id, run

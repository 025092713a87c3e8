WITH measured AS (
    UNPIVOT (
        SELECT file_id, trip_distance, fare_amount, tip_amount, total_amount, trip_duration_minutes
        FROM described
        WHERE error_type IS NULL
    ) ON COLUMNS(* EXCLUDE (file_id)) INTO NAME measure VALUE x
),
steps AS (
    SELECT f.file_id, measure, x,
           count(m.file_id) AS own, count(*) - count(m.file_id) AS usual
    FROM (SELECT DISTINCT file_id FROM measured WHERE file_id IS NOT NULL) f
    JOIN measured m ON m.file_id = f.file_id OR m.file_id IS NULL
    GROUP BY ALL
),
shares AS (
    SELECT file_id, measure, own, usual,
           sum(own) OVER so_far / sum(own) OVER whole
               - sum(usual) OVER so_far / nullif(sum(usual) OVER whole, 0) AS gap
    FROM steps
    WINDOW whole AS (PARTITION BY file_id, measure),
           so_far AS (PARTITION BY file_id, measure ORDER BY x)
)
SELECT file_id, measure, sum(own)::BIGINT AS file_trips, sum(usual)::BIGINT AS baseline_trips,
       max(abs(gap)) AS max_gap,
       max_gap > 0.1 AND max_gap > 1.95 * sqrt(
           (file_trips + baseline_trips) / (file_trips::DOUBLE * baseline_trips)
       ) AS drifted
FROM shares
GROUP BY file_id, measure

WITH entries AS (
    SELECT *, lead(execution_time) OVER w AS next_time,
           row_number() OVER w AS place,
           row_number() OVER w - row_number() OVER (
               PARTITION BY target_table, status ORDER BY execution_time, audit_id
           ) AS streak
    FROM load_audit
    WHERE execution_time IS NOT NULL AND status IN ('SUCCESS', 'FAILED')
    WINDOW w AS (PARTITION BY target_table ORDER BY execution_time, audit_id)
)
SELECT arg_min(audit_id, place) AS first_audit_id, target_table, min(execution_time) AS started_at,
       count(*) AS failures, last(next_time ORDER BY place) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 6e7 AS outage_minutes
FROM entries
WHERE status = 'FAILED'
GROUP BY target_table, streak

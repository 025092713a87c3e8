SELECT target_table, count(*) AS entries,
       count(*) FILTER (status = 'SUCCESS') AS successes,
       count(*) FILTER (status = 'FAILED') AS failures,
       last(status ORDER BY execution_time, audit_id) FILTER (execution_time IS NOT NULL)
           AS last_status,
       max(execution_time) FILTER (status = 'SUCCESS') AS last_success_time,
       last(rows_processed ORDER BY execution_time, audit_id)
           FILTER (execution_time IS NOT NULL AND status = 'SUCCESS') AS last_success_rows
FROM load_audit
GROUP BY ALL

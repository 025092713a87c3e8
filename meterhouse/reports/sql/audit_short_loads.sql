SELECT audit_id, target_table, rows_processed, execution_time,
       median(rows_processed) OVER (PARTITION BY target_table, date_trunc('month', execution_time))
           AS usual_rows
FROM load_audit
WHERE status = 'SUCCESS' AND execution_time IS NOT NULL
QUALIFY 2 * rows_processed < usual_rows

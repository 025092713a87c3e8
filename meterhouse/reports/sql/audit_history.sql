SELECT *, row_number() OVER (ORDER BY execution_time DESC NULLS FIRST, audit_id DESC) AS recency
FROM load_audit
ORDER BY recency

WITH loads(step, target_table, loaded) AS (VALUES
    (1, 'bronze.raw_taxi_trips', (SELECT count(*) FROM raw_taxi_trips)),
    (2, 'bronze.raw_taxi_zones', (SELECT count(*) FROM raw_taxi_zones)),
    (3, 'silver.taxi_trips_cleaned', (SELECT count(*) FROM trips)),
    (4, 'gold.mart_daily_trip_summary', (SELECT count(*) FROM daily))
)
SELECT (SELECT coalesce(max(audit_id), 0) FROM load_audit) + step + unnest([0, 4]) AS audit_id,
       target_table, 'SUCCESS' AS status, loaded AS rows_processed, loaded AS rows_now
FROM loads

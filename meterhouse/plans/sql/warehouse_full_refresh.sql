WITH counts(relation_name, row_count, audited) AS (VALUES
    ('bronze.raw_taxi_trips', (SELECT count(*) FROM raw_taxi_trips), true),
    ('bronze.raw_taxi_zones', (SELECT count(*) FROM raw_taxi_zones), true),
    ('silver.taxi_zones', (SELECT count(*) FROM zones), false),
    ('silver.taxi_trips_cleaned', (SELECT count(*) FROM trips), true),
    ('silver.data_quality_issues', (SELECT count(error_type) FROM monthly), false),
    ('gold.mart_daily_trip_summary', (SELECT count(*) FROM daily), true),
    ('gold.vw_daily_trip_summary', (SELECT count(*) FROM daily), false),
    ('gold.vw_trip_enriched', (SELECT count(*) FROM trips), false),
    ('gold.vw_zone_performance', (SELECT count(*) FROM zones), false),
    ('audit.load_audit', 4, false)
)
SELECT relation_name, row_count, if(audited, row_count, NULL) AS audited_rows
FROM counts

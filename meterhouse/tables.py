"""Input schemas and warehouse table definitions."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from meterhouse.functions.numbers import EXACT_DECIMAL
from meterhouse.operators.constraints import (
    ForeignKey,
    max_length,
    not_negative,
    not_null,
    primary_key,
)
from meterhouse.sources.warehouse import Table

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(*schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``schemas``, followed by the keyword-defined columns."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


# Schemas of the trip files and the zone lookup, using the original source column names.
RAW_TRIP_SCHEMA = columns(
    VendorID=DOUBLE,
    tpep_pickup_datetime=TIME,
    tpep_dropoff_datetime=TIME,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    RatecodeID=DOUBLE,
    store_and_fwd_flag=TEXT,
    PULocationID=INT,
    DOLocationID=INT,
    payment_type=DOUBLE,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    Airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
)
RAW_ZONE_SCHEMA = columns(LocationID=INT, Borough=TEXT, Zone=TEXT, service_zone=TEXT)

DELIVERED_TRIP_SCHEMA = columns(columns(file_id=LONG), RAW_TRIP_SCHEMA)

# Metrics that must be non-null and non-negative in a valid trip.
TRIP_METRICS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)

ROUTE = ("pickup_location_id", "dropoff_location_id")
TRIP_TIMES = ("pickup_datetime", "dropoff_datetime")

# Natural key: records that share it are the same trip, even if they were billed differently.
TRIP_KEY = ("vendor_id", *TRIP_TIMES, *ROUTE)

FLAG_LENGTH_CONSTRAINT = max_length("store_and_fwd_flag", 5, "flag_length")

# Bronze: raw source data with types applied.

BRONZE_TRIPS = Table(
    "bronze.raw_taxi_trips", RAW_TRIP_SCHEMA, (FLAG_LENGTH_CONSTRAINT,)
)

BRONZE_ZONES = Table(
    "bronze.raw_taxi_zones",
    RAW_ZONE_SCHEMA,
    (
        max_length("Borough", 255),
        max_length("Zone", 255),
        max_length("service_zone", 255),
    ),
)

# Incrementally loaded trips: from the first delivery of each file name, corrected files, and CSVs.
LANDED_TRIPS = Table("bronze.landed_trips", DELIVERED_TRIP_SCHEMA)
RESENT_TRIPS = Table(
    "bronze.resent_trips", DELIVERED_TRIP_SCHEMA, partition_by="file_id"
)
CSV_TRIPS = Table("bronze.csv_trips", DELIVERED_TRIP_SCHEMA, (FLAG_LENGTH_CONSTRAINT,))

# Trips from deliveries identified only by path and format.
DELIVERED_TRIPS = Table(
    "bronze.delivered_trips", DELIVERED_TRIP_SCHEMA, (FLAG_LENGTH_CONSTRAINT,)
)

DISTINCT_TRIPS = Table(
    "bronze.distinct_trips",
    columns(RAW_TRIP_SCHEMA, pickup_date=DATE),
    partition_by="pickup_date",
)

# Silver: validated trips, the zone dimension, and quarantined invalid trips.

ZONE_LENGTH_CONSTRAINTS = (
    max_length("borough", 100),
    max_length("zone", 255),
    max_length("service_zone", 100),
)

ZONES = Table(
    "silver.taxi_zones",
    columns(location_id=INT, borough=TEXT, zone=TEXT, service_zone=TEXT),
    (*primary_key("location_id"), *ZONE_LENGTH_CONSTRAINTS),
)

BASE_TRIP_SCHEMA = columns(
    vendor_id=INT,
    pickup_datetime=TIME,
    dropoff_datetime=TIME,
    pickup_location_id=INT,
    dropoff_location_id=INT,
    passenger_count=INT,
    trip_distance=DOUBLE,
    fare_amount=DOUBLE,
    tip_amount=DOUBLE,
    total_amount=DOUBLE,
    payment_type_label=TEXT,
)

TIME_FEATURES_SCHEMA = columns(
    pickup_date=DATE,
    pickup_hour=INT,
    pickup_day_name=TEXT,
    is_weekend=BOOLEAN,
    time_period=TEXT,
    trip_duration_minutes=DOUBLE,
)

TRIPS = Table(
    "silver.taxi_trips_cleaned",
    columns(columns(trip_id=LONG), BASE_TRIP_SCHEMA, TIME_FEATURES_SCHEMA),
    (
        *primary_key("trip_id", serial=True),
        *map(not_null, TRIP_TIMES),
        *(ForeignKey(f"{column}_known", column, "location_id") for column in ROUTE),
        *map(not_negative, TRIP_METRICS),
        max_length("payment_type_label", 50),
        max_length("pickup_day_name", 20),
        max_length("time_period", 20),
    ),
    parent=ZONES,
    partition_by="pickup_date",
)

# Lineage: the source delivery of each trip added since the last full refresh.
TRIP_ORIGINS = Table("silver.trip_origins", columns(trip_id=LONG, file_id=LONG))

ISSUES = Table(
    "silver.data_quality_issues",
    columns(
        issue_id=LONG,
        source_table=TEXT,
        error_type=TEXT,
        invalid_record_data=TEXT,
        created_at=TIME,
    ),
    (
        *primary_key("issue_id", serial=True),
        not_null("error_type"),
        max_length("source_table", 100),
        max_length("error_type", 255),
    ),
    defaults={"created_at": "localtimestamp()"},
)

# Gold: the daily mart, and the exact totals used to merge late-arriving trips without a rebuild.

DAILY_MART = Table(
    "gold.mart_daily_trip_summary",
    columns(
        pickup_date=DATE,
        total_trip=LONG,
        total_revenue=DecimalType(12, 2),
        average_fare=DecimalType(10, 2),
        average_distance=DecimalType(10, 2),
        average_duration=DecimalType(10, 2),
    ),
    primary_key("pickup_date"),
)

DAILY_TOTALS = Table(
    "gold.daily_trip_totals",
    columns(
        pickup_date=DATE,
        total_trip=LONG,
        revenue=EXACT_DECIMAL,
        fares=EXACT_DECIMAL,
        miles=EXACT_DECIMAL,
        seconds=EXACT_DECIMAL,
    ),
)

# Gold tables maintained by streaming queries.

LIVE_ZONE_PERFORMANCE = Table(
    "gold.live_zone_performance",
    columns(
        location_id=INT,
        borough=TEXT,
        zone=TEXT,
        total_pickup_trip=LONG,
        total_dropoff_trip=LONG,
        total_revenue=DOUBLE,
        average_fare=DOUBLE,
        average_tip=DOUBLE,
    ),
)

LIVE_ZONE_TOTALS = Table(
    "gold.live_zone_totals",
    columns(
        location_id=INT,
        pickups=LONG,
        dropoffs=LONG,
        revenue=EXACT_DECIMAL,
        fares=EXACT_DECIMAL,
        tips=EXACT_DECIMAL,
    ),
)

HOURLY_REJECT_CHANGES = Table(
    "gold.hourly_reject_changes",
    columns(vendor_id=INT, hour_start=TIME, total_trip=LONG, rejected_trips=LONG),
)

REJECT_ALERTS = Table(
    "gold.reject_rate_alerts",
    columns(
        vendor_id=INT,
        hour_start=TIME,
        total_trip=LONG,
        rejected_trips=LONG,
        reject_rate=DOUBLE,
    ),
)

WINDOW_CHANGES = Table(
    "gold.zone_demand_window_changes",
    columns(
        pickup_location_id=INT,
        window_start=TIME,
        window_end=TIME,
        total_trip=LONG,
        total_revenue=DOUBLE,
    ),
)

SPELL_CHANGES = Table(
    "gold.zone_activity_spell_changes",
    columns(
        pickup_location_id=INT, first_pickup=TIME, last_pickup=TIME, total_trip=LONG
    ),
)

# Audit: the load history, and the action each incremental job took for each delivery.

LOAD_AUDIT = Table(
    "audit.load_audit",
    columns(
        audit_id=LONG,
        target_table=TEXT,
        status=TEXT,
        rows_processed=LONG,
        execution_time=TIME,
    ),
    (
        *primary_key("audit_id", serial=True),
        not_null("target_table"),
        not_null("status"),
        max_length("target_table", 255),
        max_length("status", 50),
    ),
    defaults={"rows_processed": "0L", "execution_time": "localtimestamp()"},
)

_DELIVERY_SCHEMA = columns(file_id=LONG, file_name=TEXT, arrived_at=TIME, action=TEXT)

LANDED_DELIVERIES = Table("audit.landed_deliveries", _DELIVERY_SCHEMA)
RESENT_DELIVERIES = Table("audit.resent_deliveries", _DELIVERY_SCHEMA)
SILVER_DELIVERIES = Table("audit.silver_deliveries", _DELIVERY_SCHEMA)
MART_DELIVERIES = Table("audit.mart_deliveries", _DELIVERY_SCHEMA)

_DELIVERY_RESULT_SCHEMA = columns(
    _DELIVERY_SCHEMA, rows_loaded=LONG, reason=TEXT, audit_id=LONG
)

CSV_DELIVERIES = Table("audit.csv_deliveries", _DELIVERY_RESULT_SCHEMA)
FILE_DELIVERIES = Table("audit.file_deliveries", _DELIVERY_RESULT_SCHEMA)
REFRESH_DELIVERIES = Table("audit.refresh_deliveries", _DELIVERY_RESULT_SCHEMA)

INGESTED_FILES = Table("audit.ingested_files", columns(file_name=TEXT, path=TEXT))

"""Silver layer: the zone dimension, the valid trips, and the quarantine table for invalid trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import (
    date_of,
    day_name,
    day_part,
    is_weekend,
    minutes_between,
)
from meterhouse.functions.numbers import to_int
from meterhouse.functions.records import decode, parse_row_json, to_row_json
from meterhouse.operators.joins import (
    can_broadcast,
    filter_by_dimension,
    with_match_flag,
)
from meterhouse.operators.keyed import min_row_per_key
from meterhouse.operators.ordering import with_scan_row_numbers
from meterhouse.operators.validation import ValidationRule, classify, filter_rejected
from meterhouse.plans.audit import audited
from meterhouse.session import once_per_context, run_concurrently
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Change, Warehouse
from meterhouse.tables import (
    BRONZE_TRIPS,
    ISSUES,
    RAW_TRIP_SCHEMA,
    RAW_ZONE_SCHEMA,
    ROUTE,
    SILVER_DELIVERIES,
    TRIP_METRICS,
    TRIP_ORIGINS,
    TRIP_TIMES,
    TRIPS,
    ZONES,
    columns,
)

RAW_TIMES = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
RAW_ROUTE = ("PULocationID", "DOLocationID")

# Labels by payment code. Unlisted and null codes also map to UNKNOWN_PAYMENT.
UNKNOWN_PAYMENT = "Unknown"
PAYMENT_LABELS = {
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: UNKNOWN_PAYMENT,
    6: "Voided Trip",
}


def _any_column_sql(column_names: tuple[str, ...], condition: str) -> str:
    return " OR ".join(f"({condition.format(name)})" for name in column_names)


ORPHAN_RULE = ValidationRule(
    "Orphan LocationID", _any_column_sql(RAW_ROUTE, "{0} IS NOT NULL AND NOT {0}_known")
)

# Validation rules in priority order. They are evaluated on raw values, before any rounding.
TRIP_RULES = (
    ValidationRule("Null Datetime", _any_column_sql(RAW_TIMES, "{} IS NULL")),
    ValidationRule(
        "Invalid Datetime Order", "tpep_dropoff_datetime < tpep_pickup_datetime"
    ),
    ValidationRule("Null LocationID", _any_column_sql(RAW_ROUTE, "{} IS NULL")),
    ORPHAN_RULE,
    ValidationRule("Null Metric Value", _any_column_sql(TRIP_METRICS, "{} IS NULL")),
    ValidationRule("Invalid Passenger Count", "passenger_count <= 0"),
    ValidationRule("Negative Fare Amount", "fare_amount < 0"),
    ValidationRule("Negative Trip Distance", "trip_distance < 0"),
    ValidationRule("Negative Total Amount", "total_amount < 0"),
    ValidationRule("Negative Tip Amount", "tip_amount < 0"),
)


def clean_zones(raw_zones: DataFrame) -> DataFrame:
    """Deduplicate zones by location ID, keeping the smallest row regardless of input order."""
    renamed_zones = raw_zones.select(*RAW_ZONE_SCHEMA.names).toDF(*ZONES.schema.names)
    return min_row_per_key(renamed_zones.dropna(subset="location_id"), ["location_id"])


def with_location_flags(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Flag whether the pickup and dropoff location IDs exist in ``zones``, for the orphan rule."""
    for location_col in RAW_ROUTE:
        raw_trips = with_match_flag(
            raw_trips, location_col, zones, "location_id", f"{location_col}_known"
        )
    return raw_trips


def classify_trips(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``error_type``: the first rule each trip violates, or null for a valid trip."""
    classified_trips = classify(with_location_flags(raw_trips, zones), TRIP_RULES)
    return classified_trips.selectExpr(*raw_trips.columns, "error_type")


def filter_valid_trips(raw_trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the raw trips that :func:`classify_trips` would accept, without classifying them.

    A plain filter is enough: any value that makes one rule evaluate to null violates another.
    """
    row_level_rules = (rule for rule in TRIP_RULES if rule is not ORPHAN_RULE)
    trips = raw_trips.filter(
        " AND ".join(f"NOT ({rule.condition})" for rule in row_level_rules)
    )
    for location_col in RAW_ROUTE:
        trips = filter_by_dimension(trips, location_col, zones, "location_id")
    return trips


def project_trips(raw_trips: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the base trip columns with their silver names and types, plus ``passthrough_cols``."""
    return raw_trips.select(*_base_trip_columns(), *passthrough_cols)


def with_time_features(trips: DataFrame) -> DataFrame:
    """Add pickup calendar features and the trip duration."""
    return trips.select("*", *_time_feature_columns())


def clean_trips(
    raw_trips: DataFrame, zones: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Return valid silver trips with ``passthrough_cols`` and no ``trip_id``. Keeps duplicates."""
    return with_time_features(
        project_trips(filter_valid_trips(raw_trips, zones), *passthrough_cols)
    )


def with_trip_ids_and_features(
    projected_trips: DataFrame, start_id: int = 1
) -> DataFrame:
    """Add trip IDs and time features to projected trips.

    The input must be a scan (see :func:`with_scan_row_numbers`); IDs are assigned in scan order.
    Rows are then rebalanced by date to avoid small files in the date-partitioned table. Features
    are added afterwards to keep them out of the shuffle.
    """
    trips_with_ids = with_scan_row_numbers(projected_trips, "trip_id", start_id)
    with_pickup_date = trips_with_ids.withColumn("_date", date_of("pickup_datetime"))
    return with_time_features(with_pickup_date.hint("rebalance", "_date").drop("_date"))


def build_quality_issues(
    classified_trips: DataFrame, source_table: str = BRONZE_TRIPS.name
) -> DataFrame:
    """Return one row per rejected trip with its source table, error type and raw record as JSON."""
    return filter_rejected(classified_trips).select(
        F.lit(source_table).alias("source_table"),
        "error_type",
        to_row_json(RAW_TRIP_SCHEMA.names).alias("invalid_record_data"),
    )


def with_issue_ids(issues: DataFrame, start_id: int = 1) -> DataFrame:
    """Assign IDs to a scan of issues. Order does not matter, so no shuffle is needed."""
    return with_scan_row_numbers(issues, "issue_id", start_id)


def split_by_validity(
    raw_trips: DataFrame, zones: DataFrame, source_table: str = BRONZE_TRIPS.name
) -> tuple[DataFrame, DataFrame]:
    """Split a scan of raw trips into two scans: projected valid trips and quality issues."""
    valid_trips = project_trips(filter_valid_trips(raw_trips, zones))
    issues = build_quality_issues(classify_trips(raw_trips, zones), source_table)
    # Materialize if the lookup cannot be broadcast, as a shuffle join does not preserve row order.
    return (
        (valid_trips, issues)
        if can_broadcast(zones)
        else (materialize(valid_trips), materialize(issues))
    )


def restore_raw_columns(issues: DataFrame, *column_names: str) -> DataFrame:
    """Parse each issue's JSON record and add the given raw columns (all of them by default)."""
    schema = columns(
        **{
            name: RAW_TRIP_SCHEMA[name].dataType
            for name in column_names or RAW_TRIP_SCHEMA.names
        }
    )
    parsed = issues.withColumn("_record", parse_row_json("invalid_record_data", schema))
    return parsed.select(*issues.columns, "_record.*")


def refresh_silver(
    warehouse: Warehouse, raw_trips: DataFrame, raw_zones: DataFrame
) -> int:
    """Atomically rebuild all three silver tables from a raw trip scan; return the valid count."""
    with audited(warehouse, TRIPS) as load, warehouse.change() as change:
        change.replace(ZONES, clean_zones(raw_zones))
        change.clear(TRIP_ORIGINS, SILVER_DELIVERIES)
        trips, issues = split_by_validity(raw_trips, change.read(ZONES))
        load.rows, _ = run_concurrently(
            warehouse.spark,
            lambda: change.replace(TRIPS, with_trip_ids_and_features(trips)),
            lambda: change.replace(ISSUES, with_issue_ids(issues)),
        )
    return load.rows


def append_trips(change: Change, projected_trips: DataFrame) -> int:
    """Stage a scan of projected trips for appending to silver, continuing the trip ID sequence."""
    return change.append(
        TRIPS,
        with_trip_ids_and_features(projected_trips, change.next_id(TRIPS, "trip_id")),
    )


def append_issues(change: Change, issues: DataFrame) -> int:
    """Stage :func:`build_quality_issues` rows for quarantine, continuing the issue ID sequence."""
    return change.append(
        ISSUES, with_issue_ids(issues, change.next_id(ISSUES, "issue_id"))
    )


def append_raw_trips(change: Change, raw_trips: DataFrame) -> int:
    """Stage a scan's valid trips for silver, quarantine the rest, and return the valid count."""
    trips, issues = split_by_validity(raw_trips, change.read(ZONES))
    valid_count, _ = run_concurrently(
        raw_trips.sparkSession,
        lambda: append_trips(change, trips),
        lambda: append_issues(change, issues),
    )
    return valid_count


def insert_trips(warehouse: Warehouse, trips: DataFrame) -> int:
    """Insert complete rows, including IDs, into the silver trips table and audit the attempt.

    If any row violates a constraint, on its own or against existing rows, nothing is written and
    :class:`ConstraintViolation` is raised to identify the violation.
    """
    with audited(warehouse, TRIPS) as load:
        load.rows = warehouse.append(TRIPS, trips)
    return load.rows


@once_per_context
def _base_trip_columns() -> tuple[Column, ...]:
    return (
        to_int("VendorID").alias("vendor_id"),
        *(
            F.col(raw_name).alias(name)
            for raw_name, name in zip(RAW_TIMES + RAW_ROUTE, TRIP_TIMES + ROUTE)
        ),
        to_int("passenger_count").alias("passenger_count"),
        *(F.col(name) for name in TRIP_METRICS if name != "passenger_count"),
        decode(F.rint("payment_type"), PAYMENT_LABELS, UNKNOWN_PAYMENT).alias(
            "payment_type_label"
        ),
    )


@once_per_context
def _time_feature_columns() -> tuple[Column, ...]:
    pickup, dropoff = TRIP_TIMES
    return (
        date_of(pickup).alias("pickup_date"),
        F.hour(pickup).alias("pickup_hour"),
        day_name(pickup).alias("pickup_day_name"),
        is_weekend(pickup).alias("is_weekend"),
        day_part(pickup).alias("time_period"),
        minutes_between(pickup, dropoff).alias("trip_duration_minutes"),
    )

"""Incremental loads of delivered trips into the silver and gold layers.

As in :mod:`meterhouse.plans.deliveries`, a ledger prevents a delivery from being processed twice.
A full refresh resets the ledger of the layer it rebuilds.
"""

from pyspark.sql import DataFrame

from meterhouse.functions.clock import date_of
from meterhouse.operators.joins import (
    skew_safe_join,
    prune_to_candidate_matches,
    null_safe_anti_join,
)
from meterhouse.operators.keyed import min_row_per_key
from meterhouse.plans.audit import audited
from meterhouse.plans.deliveries import ARRIVAL, claim_all, claim_first, of_type
from meterhouse.plans.gold import merge_into_mart
from meterhouse.plans.silver import (
    append_issues,
    classify_trips,
    clean_trips,
    with_trip_ids_and_features,
    project_trips,
    build_quality_issues,
    filter_valid_trips,
)
from meterhouse.session import run_concurrently
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Change, Warehouse
from meterhouse.tables import (
    DAILY_MART,
    LANDED_TRIPS,
    MART_DELIVERIES,
    SILVER_DELIVERIES,
    TRIP_KEY,
    TRIP_ORIGINS,
    TRIPS,
    ZONES,
)


def append_new_trips(
    warehouse: Warehouse, files: DataFrame, landed_trips: DataFrame
) -> int:
    """Append delivered trips that are not yet in silver and return the number inserted.

    Trips are deduplicated by earliest arrival, then lowest ``total_amount``. Invalid rows are
    quarantined. Existing trips are read only for the dates in the incoming batch.
    """
    with audited(warehouse, TRIPS) as load, warehouse.change() as change:
        zones = change.read(ZONES)
        incoming_trips = claim_all(change, SILVER_DELIVERIES, files, landed_trips)
        valid_trips = skew_safe_join(
            filter_valid_trips(incoming_trips, zones),
            files.select(*ARRIVAL),
            ["file_id"],
        )
        issues = build_quality_issues(
            classify_trips(incoming_trips, zones), LANDED_TRIPS.name
        )
        load.rows, _ = run_concurrently(
            warehouse.spark,
            lambda: _append_unmatched_trips(
                change, materialize(project_trips(valid_trips, *ARRIVAL))
            ),
            lambda: append_issues(change, materialize(issues)),
        )
    return load.rows


def read_appended_trips(warehouse: Warehouse) -> DataFrame:
    """Return the silver trips appended from deliveries, each with its source ``file_id``."""
    origins = warehouse.read(TRIP_ORIGINS)
    # Filter on the minimum ID as a literal so the scan skips all files from the last full refresh.
    min_trip_id = origins.agg({"trip_id": "min"}).first()[0]
    trips = warehouse.read(TRIPS)
    return trips.filter(trips.trip_id >= min_trip_id).join(origins, "trip_id")


def merge_late_trips(
    warehouse: Warehouse, files: DataFrame, landed_trips: DataFrame, zones: DataFrame
) -> int:
    """Merge valid trips from Parquet files with new names into the mart and return its row count.

    The result matches a full rebuild from all trips. Dates without new trips are unchanged.
    """
    with audited(warehouse, DAILY_MART) as load, warehouse.change() as change:
        late_trips = claim_first(
            change, MART_DELIVERIES, of_type(files, "parquet"), landed_trips
        )
        load.rows = merge_into_mart(change, clean_trips(late_trips, zones))
    return load.rows


def _append_unmatched_trips(change: Change, incoming_trips: DataFrame) -> int:
    deduplicated_trips = min_row_per_key(
        incoming_trips, TRIP_KEY, [*ARRIVAL, "total_amount"]
    )
    with_pickup_date = incoming_trips.withColumn(
        "pickup_date", date_of("pickup_datetime")
    )
    existing_trips = prune_to_candidate_matches(
        change.read(TRIPS), with_pickup_date, TRIP_KEY, "pickup_date"
    )
    new_trips = materialize(
        null_safe_anti_join(deduplicated_trips, existing_trips, TRIP_KEY)
    )
    trips_with_ids = with_trip_ids_and_features(
        new_trips, change.next_id(TRIPS, "trip_id")
    )
    change.append(TRIP_ORIGINS, trips_with_ids)
    return change.append(TRIPS, trips_with_ids)

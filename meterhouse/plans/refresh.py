"""Full and incremental refreshes of the bronze, silver and gold layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.keyed import min_row_per_key
from meterhouse.plans import deliveries
from meterhouse.plans.audit import failure_audited
from meterhouse.plans.bronze import load_bronze, require_non_empty
from meterhouse.plans.gold import merge_into_mart, refresh_gold
from meterhouse.plans.silver import append_raw_trips, clean_trips, refresh_silver
from meterhouse.sources.files import ERROR_COLUMN
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Warehouse
from meterhouse.tables import (
    BRONZE_TRIPS,
    BRONZE_ZONES,
    DAILY_MART,
    ISSUES,
    LOAD_AUDIT,
    REFRESH_DELIVERIES,
    TRIPS,
    ZONES,
)

CORE_TABLES = (BRONZE_TRIPS, BRONZE_ZONES, ZONES, TRIPS, ISSUES, DAILY_MART, LOAD_AUDIT)


def refresh_warehouse(
    warehouse: Warehouse,
    trips_path: str,
    zones_path: str,
    trips_format: str = "parquet",
    zones_format: str = "csv",
    multiline: bool = True,
) -> None:
    """Rebuild every layer from a trip file and a zone lookup, creating any missing tables.

    The run stops at the first failed stage and raises its error, leaving that stage's tables and
    all downstream tables unchanged. The refresh is idempotent, so it is always safe to rerun.

    Disable ``multiline`` for large CSV trip files with one record per line.
    """
    warehouse.create(*CORE_TABLES)
    load_bronze(warehouse, BRONZE_TRIPS, trips_path, trips_format, multiline)
    load_bronze(warehouse, BRONZE_ZONES, zones_path, zones_format)
    rebuild_from_bronze(warehouse)


def rebuild_from_bronze(warehouse: Warehouse) -> None:
    """Rebuild silver and gold from the current bronze tables, which must both be non-empty."""
    require_non_empty(warehouse, BRONZE_TRIPS, BRONZE_ZONES)
    refresh_silver(
        warehouse, warehouse.read(BRONZE_TRIPS), warehouse.read(BRONZE_ZONES)
    )
    refresh_gold(warehouse, warehouse.read(TRIPS))


def refresh_incrementally(
    warehouse: Warehouse,
    files: DataFrame,
    landed_trips: deliveries.Landed,
    csv_lines: DataFrame,
) -> int:
    """Load new deliveries into bronze, silver and gold, and return the number of raw rows added.

    Deliveries with a previously seen file name are skipped; the rest are each accepted or rejected
    in full. Existing trips are not read. All layers, the audit entries and the ledger are committed
    atomically, so an interrupted run leaves no partial writes and a repeated run is a no-op.
    """
    if deliveries.unseen(files, warehouse.read(REFRESH_DELIVERIES)).isEmpty():
        return 0
    with failure_audited(warehouse, BRONZE_TRIPS), warehouse.change() as change:
        processed_files = change.read(REFRESH_DELIVERIES)
        new_files = deliveries.unseen(files, processed_files)
        first_arrivals = min_row_per_key(new_files, ["file_name"], deliveries.ARRIVAL)
        first_arrivals = deliveries.with_header_fault(
            first_arrivals.join(processed_files, "file_name", "left_anti")
        )
        first_arrivals = materialize(first_arrivals)
        parsed_rows = materialize(
            _read_delivered_rows(
                first_arrivals.filter(F.isnull(ERROR_COLUMN)), landed_trips, csv_lines
            )
        )
        skipped_files = deliveries.unseen(new_files, first_arrivals).withColumns(
            {"action": F.lit(deliveries.SKIPPED), "rows_loaded": F.lit(0)}
        )
        load_results = materialize(
            deliveries.judge(first_arrivals, parsed_rows).unionByName(
                skipped_files, True
            )
        )

        downstream_writes = []
        if rows_added := change.append(
            BRONZE_TRIPS, deliveries.accepted_rows(parsed_rows, load_results)
        ):
            raw_trips = change.appended(BRONZE_TRIPS)
            trips = clean_trips(raw_trips, change.read(ZONES))
            downstream_writes.append((TRIPS, append_raw_trips(change, raw_trips)))
            downstream_writes.append((DAILY_MART, merge_into_mart(change, trips)))
        deliveries.record_verdicts(
            change, REFRESH_DELIVERIES, load_results, BRONZE_TRIPS, downstream_writes
        )
        return rows_added


def _read_delivered_rows(
    files: DataFrame, landed_trips: deliveries.Landed, csv_lines: DataFrame
) -> DataFrame:
    parquet_rows = deliveries.landed_rows(
        landed_trips, deliveries.of_type(files, "parquet")
    )
    csv_rows = deliveries.parse_csv_deliveries(
        deliveries.of_type(files, "csv"), csv_lines
    )
    return deliveries.with_flag_fault(parquet_rows).unionByName(csv_rows)

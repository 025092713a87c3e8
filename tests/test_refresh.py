"""Tests for the full refresh and its audit log, covering successful and failed runs."""

import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from meterhouse.catalog import open_warehouse
from meterhouse.operators.constraints import ConstraintViolation
from meterhouse.plans import gold
from meterhouse.plans.audit import log_audit
from meterhouse.plans.bronze import EmptySource, load_bronze
from meterhouse.plans.refresh import refresh_warehouse
from meterhouse.sources.files import MissingColumnsError
from meterhouse.sources.warehouse import Change, Warehouse
from meterhouse.tables import (
    BRONZE_TRIPS,
    DAILY_MART,
    ISSUES,
    LOAD_AUDIT,
    RAW_ZONE_SCHEMA,
    TRIPS,
    ZONES,
)
from tests.comparing import assert_same_rows
from tests.samples import (
    at,
    collect_rows,
    collect_sorted_rows,
    trip,
    collect_column,
    write_trips_with_schema_drift,
    write_parquet,
)

MONTHLY_TRIPS = [
    trip(),
    trip(),
    trip("2026-01-06 09:00", PULocationID=2),
    trip(fare_amount=-1.0),
]
ZONE_LOOKUP_CSV = """\
LocationID,Borough,Zone,service_zone
1,North,Pier,Core
2,South,N/A,Core
3,South,Quay,
"""


class RefreshEnvironment:
    """A test warehouse with its trip and zone lookup source files."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder
        self.warehouse = Warehouse(spark, str(folder / "warehouse"))

    def sources(self, trips=MONTHLY_TRIPS, lookup=ZONE_LOOKUP_CSV) -> tuple[str, str]:
        (self.folder / "zones.csv").write_text(lookup)
        return write_parquet(self.folder / "trips.parquet", trips), str(
            self.folder / "zones.csv"
        )

    def refresh(self, **overrides) -> None:
        refresh_warehouse(self.warehouse, *self.sources(**overrides))

    def last_entries(self, count: int) -> list[tuple]:
        audit_df = self.warehouse.read(LOAD_AUDIT).orderBy("audit_id")
        return collect_rows(audit_df, "target_table", "status", "rows_processed")[
            -count:
        ]

    def contents(self, *tables) -> list[list[tuple]]:
        return [
            collect_sorted_rows(self.warehouse.read(table).drop("created_at"))
            for table in tables
        ]


@pytest.fixture(scope="module")
def refreshed_once(spark, tmp_path_factory) -> Path:
    env = RefreshEnvironment(spark, tmp_path_factory.mktemp("refreshed"))
    env.refresh()
    return env.folder


@pytest.fixture
def site(spark, refreshed_once, tmp_path) -> RefreshEnvironment:
    """Clear the session catalog and return a copy of a successfully refreshed warehouse."""
    for layer in ("gold", "silver", "bronze", "audit"):
        views = collect_column(spark.sql(f"SHOW VIEWS IN {layer}"), "viewName")
        for name in collect_column(spark.sql(f"SHOW TABLES IN {layer}"), "tableName"):
            spark.sql(f"DROP {'VIEW' if name in views else 'TABLE'} {layer}.{name}")
    return RefreshEnvironment(
        spark, Path(shutil.copytree(refreshed_once, tmp_path / "site"))
    )


def test_refresh_is_idempotent_and_appends_to_audit_log(site):
    tables = BRONZE_TRIPS, ZONES, TRIPS, ISSUES, DAILY_MART
    before = site.contents(*tables)
    site.refresh()
    assert site.contents(*tables) == before
    assert [row[0] for row in before[2]] == [1, 2, 3]
    assert site.last_entries(99) == 2 * [
        ("bronze.raw_taxi_trips", "SUCCESS", 4),
        ("bronze.raw_taxi_zones", "SUCCESS", 3),
        ("silver.taxi_trips_cleaned", "SUCCESS", 3),
        ("gold.mart_daily_trip_summary", "SUCCESS", 2),
    ]
    assert site.warehouse.read(ISSUES).filter("created_at IS NULL").isEmpty()


def test_reopened_warehouse_views_match_dataframe_transforms(spark, site):
    warehouse = open_warehouse(spark, site.warehouse.root, prefix="other_")
    warehouse.replace(ZONES, warehouse.read(ZONES).fillna("Renamed"))
    trips = warehouse.read(TRIPS)
    zones = warehouse.read(ZONES)
    assert_same_rows(
        spark.table("other_gold.vw_trip_enriched"), gold.enrich_trips(trips, zones)
    )
    assert_same_rows(
        warehouse.by_name(gold.ZONE_PERFORMANCE), gold.zone_performance(trips, zones)
    )
    assert_same_rows(
        warehouse.by_name(gold.ZONE_PICKUPS), gold.zone_pickups(trips, zones)
    )
    assert_same_rows(warehouse.by_name(TRIPS.name), trips)
    assert collect_rows(warehouse.by_name(gold.DAILY_SUMMARY)) == collect_sorted_rows(
        gold.daily_summary(trips)
    )


@pytest.mark.parametrize(
    ("source", "loaded"),
    [({"trips": []}, [0, 3]), ({"lookup": ZONE_LOOKUP_CSV.splitlines()[0]}, [4, 0])],
)
def test_empty_source_aborts_refresh_before_silver(site, source, loaded):
    before = site.contents(TRIPS, ISSUES, DAILY_MART)
    with pytest.raises(EmptySource):
        site.refresh(**source)
    assert [entry[1:] for entry in site.last_entries(2)] == [
        ("SUCCESS", row_count) for row_count in loaded
    ]
    assert site.contents(TRIPS, ISSUES, DAILY_MART) == before


def test_borough_length_violation_fails_silver_and_skips_gold(site):
    before = site.contents(ZONES, TRIPS, DAILY_MART)
    with pytest.raises(ConstraintViolation, match="borough_length"):
        site.refresh(
            trips=MONTHLY_TRIPS[:1], lookup=f"{ZONE_LOOKUP_CSV}4,{'x' * 101},Far,Core"
        )
    assert site.last_entries(1) == [("silver.taxi_trips_cleaned", "FAILED", 0)]
    assert site.contents(ZONES, TRIPS, DAILY_MART) == before


def test_numeric_overflow_fails_gold_and_preserves_mart(site):
    before = site.contents(DAILY_MART)
    with pytest.raises(PySparkException, match="does not fit"):
        site.refresh(trips=[trip(total_amount=1e10)])
    assert site.last_entries(1) == [("gold.mart_daily_trip_summary", "FAILED", 0)]
    assert site.contents(DAILY_MART) == before


def test_failed_loads_are_audited_and_preserve_existing_rows(site):
    before = site.contents(BRONZE_TRIPS)
    long_flag_path = write_parquet(
        site.folder / "flag", [trip(store_and_fwd_flag="QUEUED")]
    )
    write_parquet(site.folder / "mixed/a", MONTHLY_TRIPS)
    write_trips_with_schema_drift(
        site.folder / "mixed/b", MONTHLY_TRIPS, without="fare_amount"
    )
    failure_cases = [
        (MissingColumnsError, str(site.folder / "mixed"), "parquet"),
        (FileNotFoundError, str(site.folder / "absent"), "parquet"),
        (ValueError, long_flag_path, "json"),
        (
            MissingColumnsError,
            write_parquet(site.folder / "other", [], RAW_ZONE_SCHEMA),
            "parquet",
        ),
        (ConstraintViolation, long_flag_path, "parquet"),
    ]
    for expected_error, path, file_format in failure_cases:
        with pytest.raises(expected_error):
            load_bronze(site.warehouse, BRONZE_TRIPS, path, file_format)
    assert site.last_entries(5) == [("bronze.raw_taxi_trips", "FAILED", 0)] * 5
    assert site.contents(BRONZE_TRIPS) == before


def test_log_audit_defaults_row_count_and_timestamp(warehouse):
    log_audit(warehouse, "a.b", "SKIPPED")
    log_audit(warehouse, "a.b", "SUCCESS", 7, at("2026-03-08 02:30"))
    first, second = collect_sorted_rows(warehouse.read(LOAD_AUDIT))
    assert first[:4] == (1, "a.b", "SKIPPED", 0)
    assert abs(first[4].date() - date.today()).days <= 1
    assert second == (2, "a.b", "SUCCESS", 7, at("2026-03-08 02:30"))


def test_load_succeeds_when_audit_log_is_unwritable(
    warehouse, tmp_path, monkeypatch, caplog
):
    def fail_append(*args):
        raise OSError("read-only")

    monkeypatch.setattr(Change, "append", fail_append)
    assert (
        load_bronze(
            warehouse, BRONZE_TRIPS, write_parquet(tmp_path / "trips", MONTHLY_TRIPS)
        )
        == 4
    )
    assert "could not append to audit.load_audit" in caplog.text

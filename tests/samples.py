"""Sample test data and helpers for creating and collecting DataFrames."""

import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.dataset import INPUT_SCHEMAS
from meterhouse.plans.silver import clean_trips, clean_zones
from meterhouse.sources.files import normalize_missing
from meterhouse.sources.warehouse import Warehouse
from meterhouse.tables import (
    DELIVERED_TRIP_SCHEMA,
    LOAD_AUDIT,
    RAW_TRIP_SCHEMA,
    RAW_ZONE_SCHEMA,
)

NAN = float("nan")
MONDAY_MORNING = datetime(2026, 1, 5, 8)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def trip(
    start: datetime | str = MONDAY_MORNING, minutes: float = 15.5, **changes
) -> dict:
    """Build a valid raw trip from zone 1 to zone 2, overriding fields with `changes`."""
    pickup = at(start) if isinstance(start, str) else start
    return {
        "VendorID": 1.0,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(minutes=minutes),
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "store_and_fwd_flag": "N",
        "PULocationID": 1,
        "DOLocationID": 2,
        "payment_type": 1.0,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 13.5,
        **changes,
    }


def zone(
    location_id: int | None, borough: str | None = "North", name: str | None = None
) -> tuple:
    return location_id, borough, name or f"Zone {location_id}", "Core"


def make_delivery(
    file_id: int, name: str, day: int, file_type: str = "parquet", header=None
) -> tuple:
    """Build a `landing_files` row for a file delivered on the given day of February 2026."""
    return (
        file_id,
        name,
        file_type,
        datetime(2026, 2, day),
        header or RAW_TRIP_SCHEMA.names,
    )


def create_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def raw_trips(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return normalize_missing(
        create_df(spark, rows, RAW_TRIP_SCHEMA), RAW_TRIP_SCHEMA.names
    )


def raw_zones(spark: SparkSession, zone_ids: Iterable[int] = (1, 2, 3)) -> DataFrame:
    return create_df(spark, map(zone, zone_ids), RAW_ZONE_SCHEMA)


def zones(spark: SparkSession, zone_ids: Iterable[int] = (1, 2, 3)) -> DataFrame:
    return clean_zones(raw_zones(spark, zone_ids))


def create_cleaned_trips_df(
    spark: SparkSession, rows: Iterable[dict], zone_ids: Iterable[int] = (1, 2, 3)
) -> DataFrame:
    return clean_trips(raw_trips(spark, rows), zones(spark, zone_ids))


def files(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, rows, INPUT_SCHEMAS["landing_files"])


def create_delivered_trips_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, DELIVERED_TRIP_SCHEMA)


def write_parquet(
    path: Path, rows: Iterable[dict | tuple], schema: StructType = RAW_TRIP_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def write_trips_with_schema_drift(
    path: Path, rows: Iterable[dict], without: str | None = None
) -> str:
    """Write trips with reversed column order, some columns cast to int64 and UTC pickup times."""
    table = create_arrow_table(rows, RAW_TRIP_SCHEMA)
    type_overrides = dict.fromkeys(
        ["VendorID", "passenger_count", "PULocationID"], pa.int64()
    )
    type_overrides["tpep_pickup_datetime"] = pa.timestamp("us", "UTC")
    column_names = [name for name in reversed(RAW_TRIP_SCHEMA.names) if name != without]
    drifted_columns = {
        name: table[name].cast(type_overrides.get(name, table[name].type))
        for name in column_names
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(drifted_columns), path)
    return str(path)


def collect_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, using Arrow to avoid time zone shifts."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        collect_rows(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )


def collect_column(df: DataFrame, column) -> list:
    return [value for (value,) in collect_rows(df, column)]


def read_audit_entries(warehouse: Warehouse) -> list[tuple]:
    """Return the target table, status and row count of each audit entry, oldest first."""
    audit_df = warehouse.read(LOAD_AUDIT).orderBy("audit_id")
    return collect_rows(audit_df, "target_table", "status", "rows_processed")


def write_edge_case_inputs(source_dir: str, target_dir: Path) -> None:
    """Copy the inputs, shuffling trips and adding duplicates, random nulls and edge-case rows."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        for name in INPUT_SCHEMAS
    }
    for name, schema in {
        "raw_taxi_trips": RAW_TRIP_SCHEMA,
        "landed_trips": RAW_TRIP_SCHEMA,
    }.items():
        rows = tables[name]
        rows += [
            {**row, rng.choice(schema.names): None} for row in rng.sample(rows, 400)
        ]
        rows += rng.sample(rows, 200) + rows[:1] * 300
        rng.shuffle(rows)
    tables["raw_taxi_zones"] += [
        zone(5001, None),
        zone(5002),
        zone(5002),
        zone(5003),
        zone(None),
    ]
    route = {"PULocationID": 5001, "DOLocationID": 5002}
    tables["raw_taxi_trips"] += [
        trip("2026-03-08 01:30", 60, **route),
        trip("2026-03-08 02:20:00.000001", 45, **route),
        trip("2025-11-02 01:40", 30, fare_amount=1.0, total_amount=1.005, **route),
        trip("2025-11-02 02:10", 0, fare_amount=1.01, total_amount=0.0, **route),
        trip("1969-12-31 23:58", 5, **route),
        trip(
            "2025-12-31 23:59:30",
            50_000,
            passenger_count=0.4,
            payment_type=2.5,
            **route,
        ),
        trip("2026-01-31 23:59", 1, VendorID=NAN, tip_amount=0.0, **route),
        trip("2026-01-31 23:59", 1, VendorID=None, total_amount=-13.5, **route),
    ]
    tables["landed_trips"].append(trip(file_id=-1))
    for name, rows in tables.items():
        table = create_arrow_table(rows, INPUT_SCHEMAS[name])
        pq.write_table(table, target_dir / f"{name}.parquet", row_group_size=5_000)

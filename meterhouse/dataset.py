"""Read raw inputs from a directory and derive the warehouse layers on demand."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from meterhouse.plans.silver import (
    classify_trips,
    clean_trips,
    clean_zones,
    filter_valid_trips,
)
from meterhouse.sources.files import normalize_missing
from meterhouse.sources.scratch import new_scratch_path
from meterhouse.sources.warehouse import Table, Warehouse
from meterhouse.tables import (
    DELIVERED_TRIP_SCHEMA,
    LOAD_AUDIT,
    LONG,
    RAW_TRIP_SCHEMA,
    RAW_ZONE_SCHEMA,
    TEXT,
    TIME,
    columns,
)

INPUT_SCHEMAS = {
    "raw_taxi_trips": RAW_TRIP_SCHEMA,
    "raw_taxi_zones": RAW_ZONE_SCHEMA,
    "zone_csv_lines": columns(line_no=LONG, line_text=TEXT),
    "zone_revisions": columns(
        columns(revision_id=LONG, published_at=TIME), RAW_ZONE_SCHEMA
    ),
    "landing_files": columns(
        file_id=LONG,
        file_name=TEXT,
        file_type=TEXT,
        arrived_at=TIME,
        column_names=ArrayType(TEXT),
    ),
    "landed_trips": DELIVERED_TRIP_SCHEMA,
    "trip_csv_lines": columns(line_id=LONG, file_id=LONG, line_text=TEXT),
    "load_audit": LOAD_AUDIT.schema,
}


class Dataset:
    """The input tables in ``folder``, each a Parquet file or directory named ``<name>.parquet``.

    All DataFrames are lazy and none is persisted, so a report scans only the columns it needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))

    def new_warehouse(self, *tables: Table) -> Warehouse:
        """Create a scratch warehouse with empty ``tables`` for a trial run of a job."""
        # A metastore outlives the session, so prefix names to avoid the real warehouse's tables.
        has_metastore = self.spark.conf.get("spark.sql.catalogImplementation") == "hive"
        prefix = "trial_" if has_metastore else ""
        warehouse = Warehouse(self.spark, new_scratch_path(self.spark), prefix)
        warehouse.create(*tables)
        return warehouse

    @cached_property
    def raw_trips(self) -> DataFrame:
        """The monthly trips, with missing values normalized as in bronze."""
        return normalize_missing(self.table("raw_taxi_trips"), RAW_TRIP_SCHEMA.names)

    @cached_property
    def landed_trips(self) -> DataFrame:
        """Trips from incremental deliveries, normalized as in bronze, with their ``file_id``."""
        return normalize_missing(self.table("landed_trips"), RAW_TRIP_SCHEMA.names)

    @cached_property
    def raw_zones(self) -> DataFrame:
        return self.table("raw_taxi_zones")

    @cached_property
    def zones(self) -> DataFrame:
        """The zone dimension."""
        return clean_zones(self.raw_zones)

    @cached_property
    def zone_ids(self) -> DataFrame:
        """The known location ids. Validation needs only the ids and tolerates duplicates."""
        return self.raw_zones.selectExpr("LocationID AS location_id")

    @cached_property
    def classified_trips(self) -> DataFrame:
        """All raw trips with their ``error_type``."""
        return classify_trips(self.raw_trips, self.zone_ids)

    @cached_property
    def valid_raw_trips(self) -> DataFrame:
        """The valid trips with all their raw columns."""
        return filter_valid_trips(self.raw_trips, self.zone_ids)

    @cached_property
    def trips(self) -> DataFrame:
        """The valid trips, cleaned as in silver but without trip ids."""
        return clean_trips(self.raw_trips, self.zone_ids)

    @cached_property
    def delivered_trips(self) -> DataFrame:
        """Like :attr:`trips` for incremental deliveries, with their ``file_id``."""
        return clean_trips(self.landed_trips, self.zone_ids, "file_id")

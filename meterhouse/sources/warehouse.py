"""Versioned Parquet tables whose writes are staged and validated before being published.

Spark's overwrite mode deletes existing data before it knows whether the write will succeed. Here,
a table resolves to its latest version directory, and published files are immutable::

    <root>/<layer>/<table>/v000002/batch=1/[<partition>=<value>/]part-*.parquet

A job writes to its own staging directory and commits by renaming it. An overwrite is then published
as the next version, and an append as the next batch of the current version. If the job crashes
between these moves, the next writer completes them. This requires atomic directory renames and a
single writer at a time per warehouse.

A batch can list partitions that it overwrites. Their old directories are then moved out of the
version, and readers filter them out until the move completes.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from threading import RLock

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from meterhouse.operators.constraints import (
    Constraint,
    ConstraintViolation,
    Unique,
    UniqueSerial,
    as_row_checks,
    with_defaults,
)
from meterhouse.session import fixed_splits
from meterhouse.sources.folders import FileSystem, TemporaryFolder, write_new_parquet
from meterhouse.sources.scratch import scratch_scope

# Directories for a batch's partition overwrite markers and a table's superseded partitions.
_REPLACES, _REPLACED = "_replaces", "_replaced"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A table definition. Foreign keys reference ``parent``; ``defaults`` are SQL expressions."""

    name: str
    schema: StructType
    constraints: tuple[Constraint, ...] = ()
    parent: "Table | None" = None
    partition_by: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)

    @property
    def column_types(self) -> dict[str, str]:
        return {column.name: column.dataType.simpleString() for column in self.schema}


class ConcurrentWriteError(RuntimeError):
    """Another process wrote to a table while this one was staging rows for it."""


class Warehouse:
    """Manages the tables under one root directory, exposed in SQL as ``<prefix><layer>.<table>``.

    Warehouses that share a catalog need distinct prefixes. Otherwise, the one opened last
    overwrites the catalog entries.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.prefix = prefix
        self._files = FileSystem(spark, root)
        self.root = self._files.absolute(root)
        self._in_catalog: dict[str, Table] = {}
        self._own_batches: set[str] = set()
        self._last_seen: dict[str, int] = {}
        self._writing = RLock()

    def create(self, *tables: Table) -> None:
        """Create the tables if missing, and keep their catalog entries in sync on later writes."""
        for layer in dict.fromkeys(table.name.split(".")[0] for table in tables):
            name = self.sql_name(layer)
            location = _quote_sql_string(f"{self.root}/{layer}")
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")
        for table in tables:
            name = self._entry_name(table)
            location = self._location(table.name)
            self._files.make_folder(location)
            self._in_catalog[table.name] = table
            if self.spark.catalog.tableExists(name):
                self._point_catalog_at(table.name)
            else:
                self.spark.sql(
                    f"CREATE TABLE {name} {_build_table_ddl(table, location)}"
                )
            self._show_rows(table.name, self._not_replaced(table.name))

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a view. It reflects later changes to the underlying tables."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")

    def sql_name(self, name: str) -> str:
        """Return the catalog name of a layer, table or view."""
        return self.prefix + name

    def by_name(self, name: str) -> DataFrame:
        """Read a table or view through the catalog."""
        return self.spark.table(self.sql_name(name))

    def read(self, table: Table) -> DataFrame:
        """Read the current snapshot, valid until its partitions are overwritten or vacuumed."""
        if not (batch_count := self.batch_count(table)):
            return _create_empty_df(self.spark, table)
        predicate = table.partition_by and self._not_replaced(table.name)
        # Vary a reader option so that Spark does not reuse an earlier scan of the same directory.
        return _scan(
            self.spark,
            table,
            self._location(table.name),
            predicate,
            batches=batch_count,
        )

    def next_id(self, table: Table, column: str) -> int:
        """Return the next serial ID. IDs increase, so after an append only that batch is read."""
        if not (batch_count := self.batch_count(table)):
            return 1
        latest_batch_dir = f"{self._location(table.name)}/batch={batch_count}"
        is_append = not self._files.exists(f"{latest_batch_dir}/{_REPLACES}")
        df = (
            _scan(self.spark, table, latest_batch_dir)
            if is_append
            else self.read(table)
        )
        return (df.select(column).orderBy(F.desc(column)).first() or [0])[0] + 1

    def replace(self, table: Table, df: DataFrame) -> int:
        """Atomically overwrite a table and return the number of rows written."""
        with self.change() as change:
            return change.replace(table, df)

    def append(self, table: Table, df: DataFrame) -> int:
        """Atomically append to a table and return the number of rows written."""
        with self.change() as change:
            return change.append(table, df)

    @contextmanager
    def change(self, name: str | None = None) -> Iterator["Change"]:
        """Open a transaction that commits all of the block's writes, or none if it raises.

        Threads sharing this instance, such as streams, are serialized by a lock. Scratch tables
        created in the block are deleted on exit. Pass ``name`` to :meth:`has_applied` to check
        whether the change was published.
        """
        with self._writing, scratch_scope(self.spark), fixed_splits(self.spark):
            self._complete_committed()
            with TemporaryFolder(self.spark, self._changes("staged")) as staging:
                change = Change(self, staging)
                yield change
                change.require_no_other_writer()
                self._files.move(
                    change.folder, self._changes("committed", name or staging.name)
                )
                self._own_batches.update(change.batches.values())
            self._complete_committed()

    def has_applied(self, name: str) -> bool:
        """Return whether the named change was published, so that a retried job can skip it."""
        with self._writing:
            self._complete_committed()
        return self._files.exists(self._changes("applied", name))

    def version(self, table_name: str) -> int:
        """Return the table's current version, which is the number of times it was overwritten."""

        def version_exists(version: int) -> bool:
            return self._files.exists(
                f"{self._folder(table_name)}/{_version_name(version)}"
            )

        # Streams create thousands of versions, so list them only if no valid version is cached.
        latest_version = self._last_seen.get(table_name)
        if latest_version is None or not version_exists(latest_version):
            latest_version = max(self._versions(table_name), default=0)
        while version_exists(latest_version + 1):
            latest_version += 1
        self._last_seen[table_name] = latest_version
        return latest_version

    def batch_count(self, table: Table) -> int:
        """Return the number of batches in the current version, or 0 if the table is empty."""
        return self._files.count_children(self._location(table.name), "batch=*")

    def superseded_folders(self, table: Table) -> list[str]:
        """List the unused batch directories of older versions and overwritten partitions."""
        table_dir = self._folder(table.name)
        current_prefix = f"{self._location(table.name)}/"
        batch_dirs = self._files.glob(table_dir, "v[0-9]*/batch=*")
        replaced_dirs = self._files.glob(table_dir, f"{_REPLACED}/*/batch=*")
        return [
            path
            for path in batch_dirs + replaced_dirs
            if not path.startswith(current_prefix)
        ]

    def free_superseded(self, table: Table) -> None:
        """Vacuum the :meth:`superseded_folders` written by this instance.

        Call this only when they have no active readers. Directories from other runs are kept
        because they may still be in use.
        """
        for path in self.superseded_folders(table):
            if "/".join([table.name, *path.split("/")[-2:]]) in self._own_batches:
                self._files.remove_own(path)

    def _versions(self, table_name: str) -> list[int]:
        return [
            int(name[1:])
            for name in self._files.children(self._folder(table_name), "v[0-9]*")
        ]

    def _complete_committed(self) -> None:
        for change_name in self._files.children(self._changes("committed")):
            commit_dir = self._changes("committed", change_name)
            for table_name in self._files.children(commit_dir):
                self._publish(f"{commit_dir}/{table_name}", table_name)
            self._files.move(commit_dir, self._changes("applied", change_name))

    def _publish(self, source: str, table_name: str) -> None:
        """Publish one table's committed writes, making them visible to SQL readers atomically."""
        table_dir = self._folder(table_name)
        for marker in self._files.glob(source, f"*/batch=*/{_REPLACES}"):
            self._show_rows(table_name, f"NOT {marker.split('/')[-2]}")
        self._move_in(source, table_dir)
        self._point_catalog_at(table_name)
        if (predicate := self._not_replaced(table_name)) is None:
            return
        self._show_rows(table_name, predicate)
        latest_batch, partitions = self._replaced_partitions(table_name)
        for path in self._files.glob(
            self._location(table_name), f"*/{{{','.join(partitions)}}}"
        ):
            if path.split("/")[-2] != latest_batch:
                self._files.move(
                    path, f"{table_dir}/{_REPLACED}{path.removeprefix(table_dir)}"
                )
        self._point_catalog_at(table_name)
        self._show_rows(table_name, None)

    def _replaced_partitions(self, table_name: str) -> tuple[str, list[str]]:
        """Return the directory names of the latest batch and the partitions it overwrites."""
        location = self._location(table_name)
        latest_batch = f"batch={self._files.count_children(location, 'batch=*')}"
        return latest_batch, self._files.children(
            f"{location}/{latest_batch}/{_REPLACES}"
        )

    def _not_replaced(self, table_name: str) -> str | None:
        """Build a predicate excluding rows the latest batch overwrites, or None if not needed."""
        latest_batch, partitions = self._replaced_partitions(table_name)
        if not partitions:
            return None
        (column, *_), values = zip(*(name.split("=") for name in partitions))
        values_sql = ", ".join(map(_quote_sql_string, values))
        return f"{latest_batch} OR nvl(string({column}), '{_NULL_PARTITION}') NOT IN ({values_sql})"

    def _entry_name(self, table: Table) -> str:
        """Return the catalog name of the physical table.

        Partition discovery turns directory names into columns, so partitioned tables are exposed
        through a view.
        """
        return self.sql_name(table.name) + ("_files" if table.partition_by else "")

    def _show_rows(self, table_name: str, predicate: str | None) -> None:
        table = self._in_catalog.get(table_name)
        if table and table.partition_by:
            select_sql = (
                f"SELECT {', '.join(table.schema.names)} FROM {self._entry_name(table)}"
            )
            self.publish_view(table_name, f"{select_sql} WHERE {predicate or 'true'}")

    def _move_in(self, source: str, target: str) -> None:
        """Move a whole new version into the table, or a new batch into an existing version."""
        for version in self._files.children(source):
            if not self._files.exists(f"{target}/{version}"):
                self._files.move(f"{source}/{version}", f"{target}/{version}")
            for batch in self._files.children(f"{source}/{version}"):
                self._files.move(
                    f"{source}/{version}/{batch}", f"{target}/{version}/{batch}"
                )

    def _point_catalog_at(self, table_name: str) -> None:
        """Set the catalog location to the current version, which also refreshes the file index."""
        if table := self._in_catalog.get(table_name):
            location = _quote_sql_string(self._location(table_name))
            self.spark.sql(
                f"ALTER TABLE {self._entry_name(table)} SET LOCATION {location}"
            )

    def _changes(self, *parts: str) -> str:
        return "/".join((self.root, "_changes", *parts))

    def _folder(self, table_name: str) -> str:
        return f"{self.root}/{table_name.replace('.', '/')}"

    def _location(self, table_name: str) -> str:
        return f"{self._folder(table_name)}/{_version_name(self.version(table_name))}"


class Change:
    """A transaction holding one job's staged writes, with at most one write per table."""

    def __init__(self, warehouse: Warehouse, staging: TemporaryFolder):
        self.warehouse = warehouse
        self.folder = f"{staging.path}/checked"
        self.batches: dict[str, str] = {}
        self._staging = staging
        self._next_ids: dict[tuple[str, str], int] = {}
        self._replaced: dict[str, str] = {}
        self._found: list[tuple[Table, tuple[int, int]]] = []
        staging.make_folder(self.folder)

    def read(self, table: Table) -> DataFrame:
        """Read the table's staged overwrite if there is one, otherwise its published rows."""
        if table.name in self._replaced:
            return _scan(self.warehouse.spark, table, self._replaced[table.name])
        return self.warehouse.read(table)

    def appended(self, table: Table) -> DataFrame:
        """Read the rows that this change has staged for the table."""
        return _scan(
            self.warehouse.spark, table, f"{self.folder}/{self.batches[table.name]}"
        )

    def next_id(self, table: Table, column: str) -> int:
        """Return the next serial ID, based on the table's published rows."""
        if (table.name, column) not in self._next_ids:
            self._next_ids[table.name, column] = self.warehouse.next_id(table, column)
        return self._next_ids[table.name, column]

    def replace(self, table: Table, df: DataFrame) -> int:
        """Stage a full overwrite of the table and return the row count."""
        return self._stage(table, df, f"{self._next_version(table)}/batch=1")

    def append(self, table: Table, df: DataFrame) -> int:
        """Stage an append and return the row count.

        New keys must not duplicate existing keys, and serial keys must exceed the current maximum.
        """
        has_rows = self.warehouse.batch_count(table) > 0
        return self._stage(table, df, self._next_batch(table), joins_stored=has_rows)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Sequence[str | None]
    ) -> int:
        """Stage an overwrite of the given partitions without rewriting any others.

        ``partitions`` holds dates or integers as strings. Keys are checked only within ``df``.
        """
        batch_dir = self._next_batch(table)
        row_count = self._stage(table, df, batch_dir)
        for value in partitions:
            partition_name = f"{table.partition_by}={value or _NULL_PARTITION}"
            self._staging.make_folder(f"{batch_dir}/{_REPLACES}/{partition_name}")
        return row_count

    def clear(self, *tables: Table) -> None:
        """Truncate each non-empty table by staging an empty version."""
        for table in filter(self.warehouse.batch_count, tables):
            self._next_version(table)

    def require_no_other_writer(self) -> None:
        """Raise if a concurrent writer modified a table after this change began staging it."""
        for table, expected_state in self._found:
            if self._state(table) != expected_state:
                raise ConcurrentWriteError(
                    f"{table.name} was changed by another writer"
                )

    def _begin(self, table: Table) -> tuple[int, int]:
        self._found.append((table, state := self._state(table)))
        return state

    def _state(self, table: Table) -> tuple[int, int]:
        return self.warehouse.version(table.name), self.warehouse.batch_count(table)

    def _next_version(self, table: Table) -> str:
        version, _ = self._begin(table)
        version_dir = self._replaced[table.name] = self._folder_of(table, version + 1)
        self._staging.make_folder(version_dir)
        return version_dir

    def _next_batch(self, table: Table) -> str:
        version, batch_count = self._begin(table)
        return f"{self._folder_of(table, version)}/batch={batch_count + 1}"

    def _folder_of(self, table: Table, version: int) -> str:
        return f"{self.folder}/{table.name}/{_version_name(version)}"

    def _stage(
        self, table: Table, df: DataFrame, batch_dir: str, joins_stored: bool = False
    ) -> int:
        """Stage the rows, validating row constraints during the write and unique keys after it."""
        unvalidated_dir = f"{self._staging.path}/{table.name}"
        typed_df = with_defaults(df, table.defaults).selectExpr(
            *(
                f"CAST({name} AS {dtype}) AS {name}"
                for name, dtype in table.column_types.items()
            )
        )
        parent_df = table.parent and self.read(table.parent)
        flagged_df, checks = as_row_checks(typed_df, table.constraints, parent_df)
        unique_keys = [c for c in table.constraints if isinstance(c, Unique)]
        metrics = [
            F.count("*").alias("_rows"),
            *(check.violations() for check in checks),
        ]
        for key in (
            k for k in unique_keys if joins_stored and isinstance(k, UniqueSerial)
        ):
            is_below_next_id = F.col(key.column) < self.next_id(table, key.column)
            metrics.append(F.count_if(is_below_next_id).alias(key.name))

        observation = Observation()
        observed_df = flagged_df.observe(observation, *metrics).selectExpr(
            *table.schema.names
        )
        write_new_parquet(observed_df, unvalidated_dir, table.partition_by)
        violations = Counter(observation.get)
        if not (row_count := violations.pop("_rows")):
            return 0
        for key in unique_keys:
            duplicate_count = self._repeated_keys(
                table, key, unvalidated_dir, row_count, joins_stored
            )
            violations[key.name] += duplicate_count
        if failed_constraints := {
            c: n for c in table.constraints if (n := violations[c.name])
        }:
            raise ConstraintViolation(table.name, failed_constraints)
        self._staging.move(unvalidated_dir, batch_dir)
        self.batches[table.name] = batch_dir.removeprefix(f"{self.folder}/")
        return row_count

    def _repeated_keys(
        self, table: Table, key: Unique, path: str, row_count: int, joins_stored: bool
    ) -> int:
        staged_df = _scan(self.warehouse.spark, table, path)
        # Serial keys were already checked against the existing maximum during the write.
        if joins_stored and not isinstance(key, UniqueSerial):
            return (
                key.report(staged_df.union(self.warehouse.read(table)))
                .first()
                .violations
            )
        return key.report(staged_df).first().violations if row_count > 1 else 0


def _scan(
    spark: SparkSession,
    table: Table,
    path: str,
    predicate: str | None = None,
    **options: object,
) -> DataFrame:
    batch_fields = [StructField("batch", IntegerType())] if predicate else []
    df = (
        spark.read.schema(StructType([*table.schema, *batch_fields]))
        .options(**options)
        .parquet(path)
    )
    return (df.filter(predicate) if predicate else df).selectExpr(*table.schema.names)


def _create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.column_types.items()
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def _build_table_ddl(table: Table, location: str) -> str:
    """Build the table DDL. No partitions are declared, so one location change switches them all."""
    column_types = table.column_types
    if table.partition_by:
        column_types["batch"] = "int"
        column_types[table.partition_by] = column_types.pop(table.partition_by)
    columns = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    options = f"recursiveFileLookup {table.partition_by is None}"
    return f"({columns}) USING parquet OPTIONS ({options}) LOCATION {_quote_sql_string(location)}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _version_name(version: int) -> str:
    return f"v{version:06d}"

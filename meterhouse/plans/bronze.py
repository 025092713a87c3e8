"""Bronze layer: load source files into typed tables, keeping invalid and duplicate rows."""

from pyspark.sql import DataFrame

from meterhouse.plans.audit import audited
from meterhouse.sources.files import read_csv_lines, read_source
from meterhouse.sources.warehouse import Table, Warehouse
from meterhouse.tables import BRONZE_TRIPS, REFRESH_DELIVERIES


class EmptySource(RuntimeError):
    """Raised when a bronze table is empty, as building from it would wipe downstream layers."""


def load_bronze(
    warehouse: Warehouse,
    table: Table,
    path: str,
    file_format: str = "parquet",
    multiline: bool = True,
) -> int:
    """Overwrite the table with the source data. On failure, the existing rows are preserved."""
    with audited(warehouse, table) as load, warehouse.change() as change:
        source_df = read_source(
            warehouse.spark, path, table.schema, file_format, multiline
        )
        load.rows = change.replace(table, source_df)
        if table is BRONZE_TRIPS:
            # The overwrite also removes previously appended deliveries, so clear their records.
            change.clear(REFRESH_DELIVERIES)
    return load.rows


def load_bronze_lines(warehouse: Warehouse, table: Table, lines_df: DataFrame) -> int:
    """Like :func:`load_bronze`, for a CSV file held as rows of ``line_no`` and ``line_text``."""
    with audited(warehouse, table) as load:
        load.rows = warehouse.replace(table, read_csv_lines(lines_df, table.schema))
    return load.rows


def require_non_empty(warehouse: Warehouse, *tables: Table) -> None:
    """Raise :class:`EmptySource` if any of the tables is empty."""
    if empty_tables := [
        table.name for table in tables if not warehouse.batch_count(table)
    ]:
        raise EmptySource(f"no rows in {' and '.join(empty_tables)}")

"""Audit log with one entry per load, persisted across runs."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.clock import timestamp_ntz_literal
from meterhouse.operators.ordering import with_sequential_ids
from meterhouse.sources.warehouse import Change, Table, Warehouse
from meterhouse.tables import LOAD_AUDIT

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"


@dataclass
class LoadRun:
    """Tracks the number of rows written by an in-progress load."""

    rows: int = 0


@contextmanager
def audited(warehouse: Warehouse, table: Table) -> Iterator[LoadRun]:
    """Audit the block as SUCCESS with its row count, or as FAILED with 0 rows and re-raise."""
    load = LoadRun()
    with failure_audited(warehouse, table):
        yield load
    log.info("loaded %d rows into %s", load.rows, table.name)
    log_audit(warehouse, table.name, SUCCESS, load.rows)


@contextmanager
def failure_audited(warehouse: Warehouse, table: Table) -> Iterator[None]:
    """Audit the block only on failure, for jobs that write their own detailed success entries."""
    try:
        yield
    except Exception:
        log_audit(warehouse, table.name, FAILED)
        raise


def log_audit(
    warehouse: Warehouse,
    target_table: str,
    status: str,
    rows_processed: int | None = None,
    execution_time: datetime | None = None,
) -> None:
    """Append one audit entry. The row count defaults to 0 and the execution time to now."""
    with _suppress_audit_errors(), warehouse.change() as change:
        stage_audit(change, target_table, status, rows_processed, execution_time)


def stage_audit(
    change: Change,
    target_table: str,
    status: str,
    rows_processed: int | None = None,
    execution_time: datetime | None = None,
) -> None:
    """Stage one audit entry, to be committed together with the load that it describes."""
    values = {"target_table": F.lit(target_table), "status": F.lit(status)}
    if rows_processed is not None:
        values["rows_processed"] = F.lit(rows_processed)
    if execution_time is not None:
        values["execution_time"] = timestamp_ntz_literal(execution_time)
    audit_id = change.next_id(LOAD_AUDIT, "audit_id")
    entry_df = change.warehouse.spark.sql(f"SELECT {audit_id} AS audit_id")
    change.append(LOAD_AUDIT, entry_df.withColumns(values))


def stage_audits(
    change: Change, entries_df: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Stage one audit entry per row and return the rows with ``audit_id`` assigned in ``order``."""
    numbered_df = with_sequential_ids(
        entries_df, "audit_id", order, change.next_id(LOAD_AUDIT, "audit_id")
    )
    change.append(LOAD_AUDIT, numbered_df)
    return numbered_df


@contextmanager
def _suppress_audit_errors() -> Iterator[None]:
    """Log and suppress audit errors so they cannot fail a successful load or mask a load error."""
    try:
        yield
    except Exception:
        log.exception("could not append to %s", LOAD_AUDIT.name)

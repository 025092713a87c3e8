"""Scratch storage for intermediate results that must survive executor loss.

Results are stored under the shared directory configured in ``spark.checkpoint.dir``. Tables written
inside :func:`scratch_scope` are deleted when the scope exits, and all others when the process
exits.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from meterhouse.sources.folders import TemporaryFolder, write_new_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_process_folders: dict[str, TemporaryFolder] = {}


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to Parquet once and read them back, giving the planner their actual size."""
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    write_new_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that its query plan does not grow with each loop iteration."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scope's scratch tables on exit. DataFrames that read them must not outlive it."""
    with TemporaryFolder(spark, get_shared_folder(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    folder = _scope.get() or _get_process_folder(spark)
    return f"{folder.path}/{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
    return sc.getCheckpointDir()


def _get_process_folder(spark: SparkSession) -> TemporaryFolder:
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _process_folders:
        _process_folders[shared_dir] = TemporaryFolder(spark, shared_dir)
    return _process_folders[shared_dir]


@atexit.register
def _remove_process_folders() -> None:
    for folder in _process_folders.values():
        # If the JVM has already shut down, cleanup is left to the storage retention policy.
        with suppress(Py4JError, OSError):
            folder.remove()

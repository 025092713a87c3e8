"""Discover new files and write each micro-batch to the warehouse exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.plans.audit import SUCCESS, failure_audited, stage_audit
from meterhouse.sources.files import FILE_COLUMN, read_files
from meterhouse.sources.warehouse import Change, Table, Warehouse
from meterhouse.tables import RAW_TRIP_SCHEMA

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Feed:
    """A streaming source for Parquet files that arrive in a directory or match a glob.

    If ``every`` is set to a trigger interval such as ``"1 minute"``, the job keeps polling.
    Otherwise, it processes the available files and stops; the next run resumes from the checkpoint.

    The stream contains file paths, at most ``files_per_batch`` per micro-batch. Streaming the rows
    would require a fixed schema, which fails on type mismatches and reads missing columns as null.
    """

    path: str
    files_per_batch: int = 1000
    every: str | None = None

    def load_trips(
        self,
        warehouse: Warehouse,
        job_name: str,
        target: Table,
        stage_fn: Callable[[Change, DataFrame], int],
    ) -> StreamingQuery:
        """Run ``stage_fn`` on each micro-batch's validated, typed trips and audit the load."""
        return self.watch(
            warehouse,
            job_name,
            target,
            lambda *args: stage_load(*args, target, stage_fn),
        )

    def watch(
        self,
        warehouse: Warehouse,
        job_name: str,
        target: Table,
        stage_fn: Callable[[Change, list[str]], object],
    ) -> StreamingQuery:
        """Run ``stage_fn`` on each micro-batch's paths and commit its writes under the batch ID.

        Writes are idempotent: a committed batch that Spark replays after a crash is skipped by ID.
        A failed batch is audited as a failed load of ``target`` and stops the stream. It is retried
        when the stream restarts.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            change_name = f"{job_name}-{query_id}-{batch_id}"
            if not warehouse.has_applied(change_name):
                with failure_audited(warehouse, target), warehouse.change(
                    change_name
                ) as change:
                    stage_fn(change, sorted(row.path for row in batch_df.collect()))

        # By default, Spark ignores files modified more than a week before the newest file.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        reader = warehouse.spark.readStream.options(recursiveFileLookup=True, **options)
        paths_df = reader.load(self.path, "binaryFile", _FILE_LISTING_SCHEMA).select(
            "path"
        )
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = paths_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{job_name}")


def stage_load(
    change: Change,
    paths: list[str],
    target: Table,
    stage_fn: Callable[[Change, DataFrame], int],
) -> None:
    """Pass the files' trips to ``stage_fn`` and audit the written row count in the same change."""
    if paths:
        trips_df = read_files(change.warehouse.spark, paths, RAW_TRIP_SCHEMA).drop(
            FILE_COLUMN
        )
        stage_audit(change, target.name, SUCCESS, stage_fn(change, trips_df))

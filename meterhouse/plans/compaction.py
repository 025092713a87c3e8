"""Compact the small files created by appends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.operators.joins import skew_safe_join, filter_by_values
from meterhouse.sources.scratch import materialize
from meterhouse.sources.warehouse import Table, Warehouse

ROWS_PER_FILE = 5_000_000

# Keep adjacent rows together in runs of this size so that they still compress well.
_RUN_ROWS = 4096


def compact(
    warehouse: Warehouse, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Compact data stored in more files than needed, and return the number of rows rewritten.

    For a partitioned table, only fragmented partitions are read and atomically replaced. The data
    is unchanged and the operation is idempotent. Each output file is written by its own task, so
    ``rows_per_file`` bounds memory use per task.
    """
    if not warehouse.batch_count(table):
        return 0
    with warehouse.change() as change:
        df = change.read(table)
        partition_cols = [table.partition_by] if table.partition_by else []
        file_stats_df = count_rows_and_files(df, partition_cols).withColumn(
            "_needed", F.ceil(F.col("rows") / rows_per_file)
        )
        fragmented_df = materialize(
            file_stats_df.filter("files > greatest(_needed, 1)").select(
                *partition_cols, "_needed"
            )
        )
        if fragmented_df.isEmpty():
            return 0
        if not partition_cols:
            return change.replace(table, df.repartition(fragmented_df.first()[0]))
        run_hash = F.expr(
            f"xxhash64(_metadata.file_path, _metadata.row_index div {_RUN_ROWS})"
        )
        to_compact_df = filter_by_values(
            df.withColumn("_run", run_hash), table.partition_by, fragmented_df
        )
        # Wrap the join key in a struct so that the null partition also matches.
        null_safe_key = F.struct(*partition_cols).alias("_key")
        first_file_id = F.sum("_needed").over(Window.orderBy(*partition_cols)) - F.col(
            "_needed"
        )
        file_ranges_df = fragmented_df.select(
            null_safe_key, "_needed", first_file_id.alias("_first")
        )
        joined_df = skew_safe_join(
            to_compact_df.select("*", null_safe_key), file_ranges_df, ["_key"]
        )
        partitions, file_counts = zip(
            *fragmented_df.select(
                F.col(*partition_cols).cast("string"), "_needed"
            ).collect()
        )
        file_id = (F.col("_first") + F.pmod("_run", "_needed")).cast("int")
        repartitioned_df = joined_df.repartitionById(sum(file_counts), file_id)
        return change.replace_partitions(table, repartitioned_df, partitions)


def count_rows_and_files(table_df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count the ``rows`` and ``files`` in each group of a stored table."""
    per_file_df = table_df.groupBy(*group_cols, "_metadata.file_path").count()
    return per_file_df.groupBy(*group_cols).agg(
        F.sum("count").alias("rows"), F.count("*").alias("files")
    )

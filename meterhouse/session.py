"""Spark session configuration and utilities."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import lru_cache, wraps

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These settings do not affect results, except that ANSI mode raises an error on overflow.
SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh runs many short queries, so file listing, planning and codegen dominate its runtime.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("meterhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_split_bytes(spark: SparkSession) -> int:
    """Return the maximum input split size in bytes for splittable files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


@contextmanager
def fixed_splits(spark: SparkSession) -> Iterator[None]:
    """Keep input file partitioning stable within the block, even if the executor count changes."""
    config_key = "spark.sql.files.minPartitionNum"
    if spark.conf.get(config_key, None):
        yield
        return
    spark.conf.set(config_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def get_plan_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on source file sizes, without running a job.

    It tends to overestimate: a filter or aggregate is assumed to be as large as its input.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def once_per_context[T](build: Callable[[], T]) -> Callable[[], T]:
    """Memoize ``build`` per SparkContext, for column expressions that need many JVM calls."""
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached_build(SparkContext.getOrCreate()))


def run_concurrently[T](spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently to use otherwise idle cores.

    Waits for all steps to finish, then returns their results or raises the first error in step order.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]

"""Helpers for processing text in Spark's Python workers, in chunks of bounded size."""

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from meterhouse.llm.arrays import flatten_binary, iter_chunk_ranges

MEGABYTE = 1 << 20

_BATCH_BYTES = 4 * MEGABYTE


def as_text(column: Column | str) -> Column:
    """Cast the column to string, even if it is an untyped null."""
    return (F.col(column) if isinstance(column, str) else column).cast("string")


def encode_utf8(text: Column | str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_text(text), F.lit("")).cast("binary")


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to Python strings, replacing malformed bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_size: int = MEGABYTE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF over one binary or array column, which must not contain nulls.

    Regardless of Spark's batch size, ``func`` receives ``chunk_size`` bytes or elements at a time,
    or a single oversized value, which bounds its working memory.
    """

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_with_memory_release(batches):
            is_list = pa.types.is_nested(batch.type)
            offsets = batch.offsets.to_numpy() if is_list else flatten_binary(batch)[1]
            for first, last in iter_chunk_ranges(offsets.astype("int64"), chunk_size):
                yield func(batch[first:last])

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(evaluate, return_type)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Each batch is held both in the Python worker and in JVM off-heap memory. The setting does not
    affect results. It is left on the session because Spark only reads it at query execution time.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not spark.conf.get(config_key, None):
        spark.conf.set(config_key, _BATCH_BYTES)


def iter_with_memory_release[T](items: Iterable[T]) -> Iterator[T]:
    """Yield the items, releasing the worker's freed memory to the OS before and after each one.

    Spark reuses Python workers. Arrow and NumPy each retain freed memory that neither the other
    nor Python can reuse, so the peak usage of every step a worker runs would otherwise accumulate.
    """
    _release_memory()
    for item in items:
        yield item
        _release_memory()


def _release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # NumPy allocates through the C library, and malloc_trim is only available in glibc.
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def broadcast_model[T](value: T) -> Broadcast[T]:
    """Broadcast a model of bounded size with its code. Each Python worker deserializes it once."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that serializes a value with cloudpickle.

    Broadcasts use plain pickle, which would require this package to be installed on the executors.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)

"""Inspect the column names and types of each source file on the executors.

Spark infers a directory's schema from one file and returns null for columns missing from other
files. This module reads every Parquet footer or CSV header, and leaves reading the rows to Spark.
"""

import csv
import io
import sys
from collections.abc import Iterator, Sequence
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from meterhouse.session import get_max_split_bytes

# Pickle these helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LAYOUT_SCHEMA = "path string, uri string, column_names array<string>, column_types string, split_at string"


def list_files(spark: SparkSession, globs: Sequence[str]) -> DataFrame:
    """Recursively list the files matching the globs. File content is read only if it is used."""
    return spark.read.load(list(globs), "binaryFile", recursiveFileLookup=True)


def read_file_layouts(
    spark: SparkSession, globs: Sequence[str], file_format: str
) -> DataFrame:
    """Return each file's ``path``, ``uri``, ``column_names`` and, for Parquet, ``column_types``.

    The globs must include a URI scheme. Files that are not in the given format have no columns.
    Only the footer or header is fetched, unless the file system is accessible only through Spark.

    ``split_at`` is the line separator of an uncompressed CSV file that is too large for one task.
    It is empty for all other files.
    """
    if not globs:
        return spark.createDataFrame([], _LAYOUT_SCHEMA).limit(0)
    content_cols = [] if _arrow_can_open(globs[0]) else ["content"]
    is_large_expr = f"length > {get_max_split_bytes(spark)} AS is_large"

    def extract_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = (
                _read_layout(file, file_format) for file in batch.to_struct_array()
            )
            column_names, column_types, line_seps = zip(*layouts)
            yield pa.record_batch(
                {
                    "path": batch["path"],
                    "uri": batch["uri"],
                    "column_names": pa.array(column_names, pa.list_(pa.string())),
                    "column_types": column_types,
                    "split_at": line_seps,
                }
            )

    exprs = ("path", "_metadata.file_path AS uri", is_large_expr, *content_cols)
    return (
        list_files(spark, globs)
        .selectExpr(*exprs)
        .mapInArrow(extract_layouts, _LAYOUT_SCHEMA)
    )


def _arrow_can_open(glob: str) -> bool:
    scheme, _, rest = glob.partition(":")
    authority = rest.split("/")[2] if rest.startswith("//") else ""
    try:
        FileSystem.from_uri(f"{scheme}://{authority}/")
    except (pa.ArrowException, OSError):
        return False
    return True


def _read_layout(file: pa.StructScalar, file_format: str) -> tuple[list[str], str, str]:
    uri = file["uri"].as_py()
    if "content" in file:
        source = pa.BufferReader(file["content"].as_buffer())
    else:
        filesystem, path = FileSystem.from_uri(quote(uri, safe="%/:@"))
        source = filesystem.open_input_file(path)
    with source:
        try:
            if file_format != "csv":
                return *_read_parquet_layout(source), ""
            column_names, line_sep = _read_csv_layout(source, uri)
            return column_names, "", line_sep if file["is_large"].as_py() else ""
        except (pa.ArrowInvalid, csv.Error):
            return [], "", ""


def _read_parquet_layout(source: pa.NativeFile) -> tuple[list[str], str]:
    schema = pq.read_metadata(source).schema
    column_types = ", ".join(
        f"{column.physical_type} {column.logical_type}" for column in schema
    )
    return schema.to_arrow_schema().names, column_types


def _read_csv_layout(source: pa.NativeFile, uri: str) -> tuple[list[str], str]:
    codec = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}.get(uri.rpartition(".")[2])
    stream = pa.CompressedInputStream(source, codec) if codec else source
    lines = io.TextIOWrapper(stream, "utf-8-sig", "replace", newline="")
    first_line = lines.readline()
    line_sep = "" if codec else first_line.removeprefix(first_line.rstrip("\r\n"))
    return next(filter(None, csv.reader(chain([first_line], lines))), []), line_sep

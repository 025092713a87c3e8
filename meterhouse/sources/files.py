"""Parquet and CSV readers that enforce a declared schema."""

import csv
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from meterhouse.functions.cells import (
    null_if_missing,
    try_parse_number,
    try_parse_timestamp,
)
from meterhouse.functions.clock import to_utc_timestamp_ntz
from meterhouse.sources.folders import FileSystem, literally
from meterhouse.sources.layouts import read_file_layouts
from meterhouse.sources.splits import (
    find_irregular_files,
    reassemble_records,
    read_lines,
)

log = logging.getLogger(__name__)

FORMATS = ("parquet", "csv")

FILE_COLUMN = "_file"
ERROR_COLUMN = "_fault"
EXTRA_CELLS_ERROR = "surplus cells"

# Quotes inside a quoted cell are escaped by doubling; backslashes are literal.
_CSV_DIALECT = {"escape": '"', "columnNameOfCorruptRecord": "_uneven_line"}

# Spark does not distinguish missing cells from empty ones, so a sentinel marks the end of the line.
_END_OF_LINE_SENTINEL = "\ufdd0end"

_MAX_REPORTED_FILES = 5

_MISSING_TO_NULL_SQL = {
    "double": "nanvl({}, NULL)",
    "float": "nanvl({}, NULL)",
    "string": "nullif({}, '')",
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns from the declared schema."""


@dataclass(frozen=True)
class _Layout:
    """A group of files that can be read in one scan. ``paths`` maps each file's URI to its path."""

    header: list[str]
    split_at: str
    paths: dict[str, str]

    def globs(self, uris: Iterable[str]) -> list[str]:
        return sorted(literally(self.paths[uri]) for uri in uris)


def read_source(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    multiline: bool = True,
) -> DataFrame:
    """Read a file or directory and cast it to ``schema``. Column order and types may vary by file.

    A missing path, unsupported format or missing column in any file raises immediately. A value
    that cannot be cast to its declared type fails later, in the job that writes the rows.

    Large uncompressed CSV files are read in parallel splits. Quoted cells may contain line breaks,
    so these files are scanned for them first. If every line is known to be a complete record, set
    ``multiline=False`` to skip that scan.
    """
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(path)
    if file_format not in FORMATS:
        raise ValueError(
            f"unsupported format {file_format!r}; use one of {', '.join(FORMATS)}"
        )
    return read_files(spark, [fs.absolute(path)], schema, file_format, multiline).drop(
        FILE_COLUMN
    )


def read_files(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    file_format: str = "parquet",
    multiline: bool = True,
) -> DataFrame:
    """Read multiple absolute paths like :func:`read_source`, adding a source file column."""
    globs = list(map(literally, paths))
    if (
        file_format == "parquet"
        and len(paths) == 1
        and FileSystem(spark, *paths).is_file(*paths)
    ):
        # Spark's inferred schema is exact for a single file, so layout discovery can be skipped.
        df = spark.read.parquet(*globs)
        check_columns(df.columns, schema.names, *paths)
        return _raise_on_row_errors(
            cast_to_schema(_select_parquet_columns(df, schema.names), schema)
        )
    layouts = _group_by_layout(read_file_layouts(spark, globs, file_format))
    if paths and not layouts:
        check_columns([], schema.names, *paths)
    for layout in layouts:
        check_columns(layout.header, schema.names, *layout.paths.values())
    if len(layouts) == 1:
        return _raise_on_row_errors(
            _read_layout_group(spark, layout, globs, schema, file_format, multiline)
        )
    return _raise_on_row_errors(
        _read_layouts(spark, layouts, schema, file_format, multiline)
    )


def read_listed_files(
    layouts: DataFrame, schema: StructType, file_format: str
) -> DataFrame:
    """Read the files listed by :func:`read_file_layouts`, adding source file and error columns.

    Every file must contain all columns in ``schema``.
    """
    groups = _group_by_layout(layouts)
    for layout in groups:
        check_columns(layout.header, schema.names, *layout.paths.values())
    return _read_layouts(
        layouts.sparkSession, groups, schema, file_format, multiline=True
    )


def read_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a CSV file stored as ``line_no`` and ``line_text`` rows, like :func:`read_source`."""
    header_line_no, header_text = lines.select("line_no", "line_text").orderBy(
        "line_no"
    ).first() or (None, "")
    header = next(csv.reader([header_text.removeprefix("\N{BYTE ORDER MARK}")]))
    check_columns(header, schema.names)
    data_lines = lines.filter(F.col("line_no") > header_line_no)
    lines_with_layout = data_lines.select(
        "line_text", header_layout(F.lit(header), schema.names)
    )
    parsed = parse_cells_by_header(lines_with_layout, schema.names, len(header))
    return _raise_on_row_errors(cast_to_schema(parsed, schema))


def check_columns(actual: Sequence[str], expected: Sequence[str], *files: str) -> None:
    """Raise on missing columns and warn on extra ones. Unlike Spark, matching is case-sensitive."""
    more_files = (
        f" and {len(files) - _MAX_REPORTED_FILES} more files"
        if len(files) > _MAX_REPORTED_FILES
        else ""
    )
    location = (
        f" in {', '.join(files[:_MAX_REPORTED_FILES])}{more_files}" if files else ""
    )
    if missing := [name for name in expected if name not in actual]:
        raise MissingColumnsError(f"missing columns: {', '.join(missing)}{location}")
    if extra := [name for name in actual if name not in expected]:
        log.warning("dropping extra columns: %s%s", extra, location)


def with_cells(lines: DataFrame, text_col: str, max_cells: int) -> DataFrame:
    """Parse each CSV line into an unpadded ``cells`` array.

    The array is null if the line has more than ``max_cells`` cells or an unclosed quote.
    """
    cell_names = [f"cell{index}" for index in range(max_cells + 1)]
    schema = ", ".join(f"{name} string" for name in cell_names)
    record = F.from_csv(
        F.concat(text_col, F.lit(f",{_END_OF_LINE_SENTINEL}")), schema, _CSV_DIALECT
    )
    sentinel_pos = F.array_position("cells", _END_OF_LINE_SENTINEL).cast("int")
    return (
        lines.withColumn("cells", record)
        .withColumn("cells", F.array(*(f"cells.{name}" for name in cell_names)))
        .withColumn(
            "cells", F.when(sentinel_pos > 0, F.slice("cells", 1, sentinel_pos - 1))
        )
    )


def header_layout(header: Column, columns: Sequence[str]) -> Column:
    """Build a ``layout`` struct with the header's width and the first index of each column name."""
    positions = F.transform(
        F.lit(list(columns)), lambda name: F.array_position(header, name) - 1
    )
    fields = F.size(header).alias("width"), positions.cast("array<int>").alias("places")
    return F.struct(*fields).alias("layout")


def parse_cells_by_header(
    lines: DataFrame, columns: Sequence[str], max_width: int
) -> DataFrame:
    """Parse each non-empty ``line_text`` into the given string columns using its row's ``layout``.

    Missing cells and missing-value markers become null. Lines with more cells than their header are
    flagged in the error column. ``max_width`` is the largest header width across all layouts.
    """
    parsed = with_cells(lines.filter("line_text != ''"), "line_text", max_width)
    return parsed.withColumn("cells", F.transform("cells", null_if_missing)).selectExpr(
        *(name for name in lines.columns if name not in ("line_text", "layout")),
        *(
            f"get(cells, layout.places[{index}]) AS {name}"
            for index, name in enumerate(columns)
        ),
        f"if(array_size(cells) <= layout.width, NULL, '{EXTRA_CELLS_ERROR}') AS {ERROR_COLUMN}",
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their declared types, keeping each row's first error in the error column."""
    source_types = {field.name: field.dataType for field in df.schema}
    columns_by_cast = defaultdict(list)
    for field in schema:
        if source_types[field.name] != field.dataType:
            columns_by_cast[source_types[field.name], field.dataType].append(field.name)
    # Cast columns with the same source and target types as one array. Separate expressions per
    # column would generate code too large for the JVM to compile.
    cast_exprs = {}
    for group_index, ((source_type, target_type), columns) in enumerate(
        columns_by_cast.items()
    ):
        cast_values = F.transform(
            F.array(*columns),
            lambda value: _try_cast_lossless(value, source_type, target_type),
        )
        df = df.withColumn(f"_typed{group_index}", cast_values)
        cast_exprs |= {
            name: f"_typed{group_index}[{index}]" for index, name in enumerate(columns)
        }
    error_exprs = (
        f"if({name} IS NOT NULL AND {expr} IS NULL, 'unreadable {name}', NULL)"
        for name, expr in cast_exprs.items()
    )
    cast_exprs[ERROR_COLUMN] = f"coalesce({', '.join([ERROR_COLUMN, *error_exprs])})"
    return df.selectExpr(
        *(f"{cast_exprs.get(name, name)} AS {name}" for name in source_types)
    )


def normalize_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and empty strings with null in the given columns.

    Spark treats NaN as greater than any number, so it would pass range checks and corrupt sums.
    """
    templates = {
        name: _MISSING_TO_NULL_SQL.get(dtype, "{}")
        for name, dtype in df.dtypes
        if name in columns
    }
    return df.selectExpr(
        *(f"{templates.get(name, '{}').format(name)} AS {name}" for name in df.columns)
    )


def _group_by_layout(layouts: DataFrame) -> list[_Layout]:
    """Collect the distinct layouts, each with its list of files."""
    files = F.collect_set(F.struct("path", "uri")).alias("files")
    groups = (
        layouts.groupBy("column_names", "column_types", "split_at").agg(files).collect()
    )
    sorted_groups = sorted(
        (group.column_names, sorted(group.files), group.split_at) for group in groups
    )
    return [
        _Layout(header, split_at, {uri: path for path, uri in group_files})
        for header, group_files, split_at in sorted_groups
    ]


def _read_layouts(
    spark: SparkSession,
    layouts: Sequence[_Layout],
    schema: StructType,
    file_format: str,
    multiline: bool,
) -> DataFrame:
    """Read each layout in one scan, regardless of file count, and union the results."""
    null_cols = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    df = (
        spark.range(0)
        .select(*null_cols, F.lit("").alias(FILE_COLUMN), F.lit("").alias(ERROR_COLUMN))
        .limit(0)
    )
    for layout in layouts:
        globs = layout.globs(layout.paths)
        df = df.unionByName(
            _read_layout_group(spark, layout, globs, schema, file_format, multiline)
        )
    return df


def _read_layout_group(
    spark: SparkSession,
    layout: _Layout,
    globs: list[str],
    schema: StructType,
    file_format: str,
    multiline: bool,
) -> DataFrame:
    if multiline and layout.split_at:
        return cast_to_schema(_read_large_csv(spark, layout, schema.names), schema)
    if file_format == "csv":
        return cast_to_schema(
            _read_csv(spark, layout.header, globs, schema.names, multiline), schema
        )
    df = spark.read.parquet(*globs, recursiveFileLookup=True)
    return cast_to_schema(_select_parquet_columns(df, schema.names), schema)


def _select_parquet_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    with_metadata = df.selectExpr(
        *columns,
        f"_metadata.file_path AS {FILE_COLUMN}",
        f"STRING(NULL) AS {ERROR_COLUMN}",
    )
    return normalize_missing(with_metadata, columns)


def _read_csv(
    spark: SparkSession,
    header: Sequence[str],
    globs: list[str],
    columns: Sequence[str],
    multiline: bool,
) -> DataFrame:
    options = {**_CSV_DIALECT, "multiLine": multiline, "recursiveFileLookup": True}
    df = spark.read.csv(globs, _build_string_schema(header), header=True, **options)
    return _select_named_columns(
        df.withColumn(FILE_COLUMN, F.col("_metadata.file_path")), header, columns
    )


def _read_large_csv(
    spark: SparkSession, layout: _Layout, columns: Sequence[str]
) -> DataFrame:
    """Read CSV files in parallel splits, returning the same rows as a multiline :func:`_read_csv`."""
    header, dfs = layout.header, []
    irregular_uris = find_irregular_files(
        read_lines(spark, layout.globs(layout.paths), layout.split_at)
    )
    if regular_uris := layout.paths.keys() - irregular_uris:
        dfs.append(
            _read_csv(
                spark, header, layout.globs(regular_uris), columns, multiline=False
            )
        )
    if irregular_uris:
        lines = read_lines(spark, layout.globs(irregular_uris), layout.split_at)
        records, malformed_uris = reassemble_records(lines)
        record = F.from_csv("line_text", _build_string_schema(header), _CSV_DIALECT)
        parsed = records.withColumn("record", record).selectExpr(
            "record.*", f"uri AS {FILE_COLUMN}"
        )
        dfs.append(_select_named_columns(parsed, header, columns))
        if malformed_uris:
            dfs.append(
                _read_csv(
                    spark, header, layout.globs(malformed_uris), columns, multiline=True
                )
            )
    return reduce(DataFrame.unionByName, dfs)


def _positional_column_names(header: Sequence[str]) -> list[str]:
    """Name columns by position, because Spark renames columns that differ only in case."""
    return [f"_cell{index}" for index in range(len(header))]


def _build_string_schema(header: Sequence[str]) -> str:
    return ", ".join(
        f"{name} string" for name in [*_positional_column_names(header), "_uneven_line"]
    )


def _select_named_columns(
    df: DataFrame, header: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    # Spark marks lines with too few or too many cells as corrupt; only extra cells are errors here.
    df = with_cells(df, "_uneven_line", len(header))
    has_extra_cells = F.isnotnull("_uneven_line") & F.isnull("cells")
    # Spark only checks the cell count when all columns are read; the array prevents column pruning.
    cells = df.select(
        F.transform(F.array(*_positional_column_names(header)), null_if_missing).alias(
            "cells"
        ),
        FILE_COLUMN,
        F.when(has_extra_cells, EXTRA_CELLS_ERROR).alias(ERROR_COLUMN),
    )
    select_exprs = (f"cells[{header.index(name)}] AS {name}" for name in columns)
    return cells.selectExpr(*select_exprs, FILE_COLUMN, ERROR_COLUMN)


def _try_cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast ``value`` to ``target_type``, returning null if the cast is invalid or lossy."""
    is_string = isinstance(source_type, StringType)
    if isinstance(target_type, NumericType):
        number = try_parse_number(value) if is_string else value
        converted = number.try_cast(target_type)
        is_integral = isinstance(target_type, IntegralType)
        return F.when(converted == number, converted) if is_integral else converted
    if isinstance(target_type, TimestampNTZType) and is_string:
        return try_parse_timestamp(value)
    if isinstance(target_type, TimestampNTZType) and isinstance(
        source_type, TimestampType
    ):
        return to_utc_timestamp_ntz(value)
    return value.try_cast(target_type)


def _raise_on_row_errors(df: DataFrame) -> DataFrame:
    """Drop the error column and make the first column raise when evaluated on a row with an error."""
    first_col, *other_cols = (name for name in df.columns if name != ERROR_COLUMN)
    guard_expr = f"if({ERROR_COLUMN} IS NULL, {first_col}, raise_error({ERROR_COLUMN})) AS {first_col}"
    return df.selectExpr(guard_expr, *other_cols)

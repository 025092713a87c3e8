"""Helpers for comparing Spark results with DuckDB queries over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterhouse.dataset import INPUT_SCHEMAS


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the datasets in ``input_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            pattern = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(pattern)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, input_dir: str, sql: str, check_order: bool = False
) -> None:
    assert_same_table(result.toArrow(), run_sql(input_dir, sql), check_order)


def assert_same_rows(result: DataFrame, expected: DataFrame) -> None:
    assert_same_table(result.toArrow(), expected.toArrow())


def assert_same_table(
    actual: pa.Table, expected: pa.Table, check_order: bool = False
) -> None:
    """Assert that column names, types and rows match, with a small tolerance for floats."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not check_order:
        actual = _sort_for_comparison(actual)
        expected = _sort_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            f"list of {field.type.value_type}" if _is_list(field) else str(field.type),
        )
        for field in table.schema
    ]


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error cannot misalign rows."""
    sort_fields = [field for field in table.schema if not _is_list(field)]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )


def _is_list(field: pa.Field) -> bool:
    return pa.types.is_list(field.type)

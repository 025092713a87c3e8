"""Profile every column of a table in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

from meterhouse.functions.numbers import zero_fill

_TYPES_BY_CATEGORY = {"number": "double", "time": "timestamp_ntz", "text": "string"}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, exact distinct and negative counts, min and max.

    Values are counted map-side before the shuffle and grouped by value rather than just by
    column, so neither a frequent value nor a high-cardinality column overloads a task.
    """
    categories = [_get_type_category(field.dataType) for field in df.schema]
    cells_sql = ", ".join(
        _build_cell_sql(index, name, categories[index])
        for index, name in enumerate(df.columns)
    )
    unpivoted_df = df.selectExpr(
        f"stack({len(categories)}, {cells_sql}) AS (index, {', '.join(_TYPES_BY_CATEGORY)})"
    )
    value_counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    is_missing = F.isnull("number") & F.isnull("time") & F.isnull("text")
    stats_df = value_counts_df.groupBy("index").agg(
        _sum_counts_where(is_missing).alias("missing_count"),
        F.count_if(~is_missing).alias("distinct_count"),
        _sum_counts_where(F.col("number") < 0).alias("negative_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
    )
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(df.columns)).alias("index", "column_name")
    )
    is_numeric = F.get(F.lit(categories), "index") == "number"
    return column_names_df.join(stats_df, "index", "left").select(
        "column_name",
        zero_fill("missing_count").alias("missing_count"),
        zero_fill("distinct_count").alias("distinct_count"),
        F.when(is_numeric, zero_fill("negative_count")).alias("negative_count"),
        "min_value",
        "max_value",
        "min_time",
        "max_time",
    )


def _get_type_category(data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        return "number"
    return "time" if isinstance(data_type, TimestampNTZType) else "text"


def _build_cell_sql(index: int, name: str, column_category: str) -> str:
    """Build a column's ``stack`` arguments: its index, then its value or NULL per type category."""
    values = (
        f"`{name}`" if category == column_category else "NULL"
        for category in _TYPES_BY_CATEGORY
    )
    casts = (
        f"CAST({value} AS {data_type})"
        for value, data_type in zip(values, _TYPES_BY_CATEGORY.values())
    )
    return f"{index}, {', '.join(casts)}"


def _sum_counts_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")))

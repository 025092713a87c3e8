"""Window functions for summary tables, such as those with one row per date or zone.

All rows with the same ``partition_cols`` values go to a single task. That suits calendar and
lookup tables, but not fact tables. For those, see :mod:`meterhouse.operators.ordering`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    value_col: str, order_col: str, partition_cols: Sequence[Column | str] = ()
) -> Column:
    """Return the cumulative sum of ``value_col`` up to and including the current row."""
    return F.sum(value_col).over(Window.partitionBy(*partition_cols).orderBy(order_col))


def lag_value(
    value_col: str, order_col: str, partition_cols: Sequence[str] = (), offset: int = 1
) -> Column:
    """Return ``value_col`` from ``offset`` rows back, or null, ignoring gaps in ``order_col``."""
    return F.lag(value_col, offset).over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    )


def lag_difference(
    value_col: str, order_col: str, partition_cols: Sequence[str] = (), offset: int = 1
) -> Column:
    """Return ``value_col`` minus its :func:`lag_value`."""
    return F.col(value_col) - lag_value(value_col, order_col, partition_cols, offset)


def moving_average(
    value_col: str, order_col: str, window_size: int, partition_cols: Sequence[str] = ()
) -> Column:
    """Return the mean of ``value_col`` over a trailing window of up to ``window_size`` rows."""
    return F.avg(value_col).over(
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(1 - window_size, 0)
    )


def rank_by(value_col: str, partition_cols: Sequence[str] = ()) -> Column:
    """Rank rows by ``value_col`` in descending order. Ties share a rank and leave gaps."""
    return F.rank().over(Window.partitionBy(*partition_cols).orderBy(F.desc(value_col)))


def share_of_total(value_col: str, partition_cols: Sequence[str] = ()) -> Column:
    """Return ``value_col`` as a fraction of its total within the window partition."""
    return F.col(value_col) / F.sum(value_col).over(Window.partitionBy(*partition_cols))


def with_overall_aggregates(
    summary_df: DataFrame, partition_cols: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add aggregates over the entire window partition to each row, for comparison."""
    window = Window.partitionBy(*partition_cols)
    return summary_df.withColumns(
        {name: agg_expr.over(window) for name, agg_expr in aggregates.items()}
    )


def top_k(
    df: DataFrame, value_col: str, k: int, tiebreak_cols: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows by ``value_col``, then ``tiebreak_cols`` ascending, nulls last."""
    return df.orderBy(F.desc(value_col), *map(F.asc_nulls_last, tiebreak_cols)).limit(k)

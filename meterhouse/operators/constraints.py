"""Table constraints, which Parquet tables can declare but Spark does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.numbers import zero_fill
from meterhouse.operators.joins import with_match_flag


@dataclass(frozen=True)
class RowCheck:
    """Row-level check that fails when the SQL predicate ``broken`` is true. A null result passes."""

    name: str
    broken: str
    kind: str = "check"

    def violations(self) -> Column:
        return F.expr(f"count_if({self.broken}) AS {self.name}")


@dataclass(frozen=True)
class ForeignKey:
    """Every non-null value of ``column`` must match a ``parent_key`` in the parent table."""

    name: str
    column: str
    parent_key: str
    kind = "foreign key"


@dataclass(frozen=True)
class Unique:
    """Non-null values must be unique. Each duplicated value counts as one violation."""

    name: str
    column: str
    kind = "primary key"

    def report(self, df: DataFrame) -> DataFrame:
        duplicate_count = F.count_if(F.isnotnull(self.column) & (F.col("count") > 1))
        return _summarize_constraint(
            df.groupBy(self.column).count(), self.name, duplicate_count
        )


@dataclass(frozen=True)
class UniqueSerial(Unique):
    """:class:`Unique` for a dense integer key. Each extra row for a key counts as one violation.

    Packing 64 consecutive IDs into one bitmask reduces the shuffled rows by up to 64x.
    """

    def report(self, df: DataFrame) -> DataFrame:
        bitmasks = df.groupBy(F.shiftright(self.column, 6)).agg(
            F.count("*").alias("count"),
            F.count(self.column).alias("ids"),
            F.bit_or(F.expr(f"shiftleft(1L, CAST({self.column} & 63 AS INT))")).alias(
                "seen"
            ),
        )
        return _summarize_constraint(
            bitmasks, self.name, F.sum(F.col("ids") - F.bit_count("seen"))
        )


Constraint = RowCheck | ForeignKey | Unique


class ConstraintViolation(ValueError):
    """Raised when rows being written violate the target table's constraints.

    ``violations`` maps constraint names to violation counts, and ``kinds`` lists their types.
    """

    def __init__(self, table: str, counts: Mapping[Constraint, int]):
        self.violations = {c.name: count for c, count in counts.items()}
        self.kinds = sorted({c.kind for c in counts})
        summary = ", ".join(
            f"{c.kind} {c.name} ({count})" for c, count in counts.items()
        )
        super().__init__(f"rows for {table} break {summary}")


def not_null(column: str, name: str | None = None) -> RowCheck:
    """Require the column to be non-null."""
    return RowCheck(name or f"{column}_present", f"{column} IS NULL", "not null")


def not_negative(column: str) -> RowCheck:
    """Require the column to be non-negative."""
    return RowCheck(f"{column}_min", f"{column} < 0")


def max_length(column: str, limit: int, name: str | None = None) -> RowCheck:
    """Require a string column to have at most ``limit`` code points."""
    return RowCheck(name or f"{column}_length", f"length({column}) > {limit}")


def primary_key(column: str, serial: bool = False) -> tuple[RowCheck, Unique]:
    """Require the column to be non-null and unique."""
    return not_null(column), (UniqueSerial if serial else Unique)(
        f"{column}_unique", column
    )


def count_violations(
    df: DataFrame, constraints: Sequence[Constraint], parent: DataFrame | None = None
) -> DataFrame:
    """Return one row per constraint with ``constraint_name``, ``rows_checked`` and ``violations``.

    Row checks and foreign keys referencing ``parent`` share one scan. Each unique constraint needs
    an additional single-column scan.
    """
    reports = [c.report(df) for c in constraints if isinstance(c, Unique)]
    df, checks = as_row_checks(df, constraints, parent)
    if checks:
        totals = df.agg(
            F.count("*").alias("rows_checked"), *(c.violations() for c in checks)
        )
        reports.append(
            totals.unpivot("rows_checked", None, "constraint_name", "violations")
        )
    report = reduce(DataFrame.unionByName, reports)
    return report.select("constraint_name", "rows_checked", "violations")


def as_row_checks(
    df: DataFrame, constraints: Sequence[Constraint], parent: DataFrame | None
) -> tuple[DataFrame, list[RowCheck]]:
    """Return ``df`` with foreign key match flags, and the checks that can be evaluated per row."""
    checks = [c for c in constraints if isinstance(c, RowCheck)]
    for fk in (c for c in constraints if isinstance(c, ForeignKey)):
        df = with_match_flag(df, fk.column, parent, fk.parent_key, f"_{fk.name}")
        checks.append(RowCheck(fk.name, f"{fk.column} IS NOT NULL AND NOT _{fk.name}"))
    return df, checks


def with_defaults(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Add missing columns from their default SQL expressions. Existing nulls are preserved."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: F.expr(sql) for name, sql in defaults.items() if name not in existing_cols
    }
    return df.withColumns(missing_cols) if missing_cols else df


def _summarize_constraint(
    groups: DataFrame, name: str, violations: Column
) -> DataFrame:
    return groups.agg(
        F.lit(name).alias("constraint_name"),
        zero_fill(F.sum("count")).alias("rows_checked"),
        zero_fill(violations).alias("violations"),
    )

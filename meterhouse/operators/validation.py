"""Classify rows as valid or rejected using an ordered list of validation rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ERROR_TYPE = "error_type"


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """An error label and its violation condition, given as a Column or SQL expression.

    A condition that evaluates to null is not a violation.
    """

    label: str
    condition: Column | str

    @property
    def broken(self) -> Column:
        return (
            F.expr(self.condition)
            if isinstance(self.condition, str)
            else self.condition
        )


def classify(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add ``error_type``: the label of the first rule that a row violates, or null."""
    return df.withColumn(ERROR_TYPE, F.coalesce(*_build_violation_labels(rules)))


def filter_valid(classified_df: DataFrame) -> DataFrame:
    """Return the rows that pass every rule."""
    return classified_df.filter(F.isnull(ERROR_TYPE)).drop(ERROR_TYPE)


def filter_rejected(classified_df: DataFrame) -> DataFrame:
    """Return the rows that violate a rule: the exact complement of :func:`filter_valid`."""
    return classified_df.filter(F.isnotnull(ERROR_TYPE))


def count_violation_combinations(
    df: DataFrame, rules: Sequence[ValidationRule]
) -> DataFrame:
    """Count the rejected rows by ``labels``, the array of all rules that they violate."""
    label_cols = [
        label.alias(f"_rule{index}")
        for index, label in enumerate(_build_violation_labels(rules))
    ]
    counts_df = filter_rejected(classify(df, rules)).groupBy(*label_cols).count()
    labels = F.array_compact(F.array(*counts_df.columns[:-1]))
    return counts_df.select(labels.alias("labels"), "count")


def _build_violation_labels(rules: Sequence[ValidationRule]) -> list[Column]:
    return [F.when(rule.broken, rule.label) for rule in rules]

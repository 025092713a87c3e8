"""MLlib linear model fitting on weighted trip aggregates."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.numbers import zero_fill
from meterhouse.operators.joins import skew_safe_join
from meterhouse.sources.scratch import materialize

# Category values are bucketed modulo this, which bounds MLlib's coefficient count for any input IDs.
LEVELS_PER_CATEGORY = 1 << 16


@dataclass(frozen=True)
class LinearModel:
    """An intercept, a slope per numeric feature, and an ``effect`` table for categorical levels."""

    intercept: float
    slopes: Mapping[str, float]
    categories: Sequence[str]
    effects: DataFrame

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the linear predictor as ``output_col``. Null and unseen levels contribute zero."""
        terms = [zero_fill(f"{category}_effect") for category in self.categories]
        terms += [slope * F.col(feature) for feature, slope in self.slopes.items()]
        joined = _look_up(df, self.effects, self.categories, "effect")
        return joined.select(
            *df.columns, sum(terms, F.lit(self.intercept)).alias(output_col)
        )


def fit_on_aggregates(
    estimator: LinearRegression | LogisticRegression,
    aggregates: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    penalty: float,
) -> LinearModel | None:
    """Fit a linear model of ``label`` on integer-valued categorical features and numeric features.

    Rows are weighted by ``trips``. The ridge ``penalty`` is on the same scale, so it shrinks the
    coefficients of rare levels and weakens as the data grows. Return ``None`` for empty input.
    """
    if not (total_weight := aggregates.agg(F.sum("trips")).first()[0]):
        return None
    levels = materialize(_index_levels(aggregates, categorical_cols))
    cardinalities = dict(sorted(levels.groupBy("category").count().collect()))
    estimator.setWeightCol("trips").setStandardization(False).setRegParam(
        penalty / total_weight
    )
    model = estimator.fit(
        _with_features(aggregates, levels, cardinalities, numeric_cols)
    )

    level_keys = [
        (category, index)
        for category, size in cardinalities.items()
        for index in range(size)
    ]
    coefs = model.coefficients.toArray()
    coef_table = pa.table(
        [*zip(*level_keys), coefs[: len(level_keys)]], ["category", "index", "effect"]
    )
    effects = levels.join(
        aggregates.sparkSession.createDataFrame(coef_table), ["category", "index"]
    )
    slopes = dict(zip(numeric_cols, coefs[len(level_keys) :].tolist()))
    return LinearModel(
        model.intercept, slopes, list(cardinalities), materialize(effects)
    )


def _level(category: str) -> Column:
    return F.pmod(F.col(category).cast("long"), F.lit(LEVELS_PER_CATEGORY))


def _index_levels(aggregates: DataFrame, categorical_cols: Sequence[str]) -> DataFrame:
    wide = aggregates.select(
        *(_level(category).alias(category) for category in categorical_cols)
    )
    levels = (
        wide.unpivot([], list(categorical_cols), "category", "level")
        .dropna()
        .distinct()
    )
    index = F.row_number().over(Window.partitionBy("category").orderBy("level")) - 1
    return levels.withColumn("index", index)


def _look_up(
    df: DataFrame, levels: DataFrame, categorical_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Join ``levels`` to add a ``<category>_<value_col>`` column for each categorical feature."""
    for category in categorical_cols:
        lookup = levels.filter(F.col("category") == category).select("level", value_col)
        df = df.withColumn("_level", _level(category))
        df = skew_safe_join(
            df, lookup.toDF("_level", f"{category}_{value_col}"), ["_level"], "left"
        )
    return df.drop("_level")


def _with_features(
    aggregates: DataFrame,
    levels: DataFrame,
    cardinalities: Mapping[str, int],
    numeric_cols: Sequence[str],
) -> DataFrame:
    """One-hot encode categorical features. Nulls map to the last index, which the encoder drops."""
    index_cols = [
        F.coalesce(f"{name}_index", F.lit(size)).alias(
            f"{name}_index",
            metadata={"ml_attr": {"type": "nominal", "num_vals": size + 1}},
        )
        for name, size in cardinalities.items()
    ]
    indexed = _look_up(aggregates, levels, list(cardinalities), "index")
    indexed = indexed.select("label", "trips", *numeric_cols, *index_cols)
    one_hot_cols = [f"{name}_flags" for name in cardinalities]
    encoder = OneHotEncoder(
        inputCols=[f"{name}_index" for name in cardinalities], outputCols=one_hot_cols
    )
    assembler = VectorAssembler(
        inputCols=[*one_hot_cols, *numeric_cols], outputCol="features"
    )
    return assembler.transform(encoder.fit(indexed).transform(indexed))

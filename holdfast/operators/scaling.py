"""Standardization by mean and population standard deviation.

Unlike MLlib's scaler, which uses the sample standard deviation and works on vectors, this keeps named feature columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, when

from holdfast.functions.sql_text import literal, quoted
from holdfast.operators.reshape import (
    aggregate_columns,
    aggregate_numeric_columns,
    with_expressions,
)
from holdfast.sources.tables import create_small_df


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble the features into an MLlib vector. Vectors can't hold nulls, so nulls are replaced with 0."""
    return array_to_vector(
        expr(
            f"array({', '.join(f'coalesce(double({quoted(name)}), 0)' for name in features)})"
        )
    )


def feature_moments(complete_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the ``mean`` and population ``std`` per ``feature``, or nulls for empty input.

    For a constant feature, the mean is exactly its value and the standard deviation is exactly 0.
    """
    is_constant = "min(value) = max(value)"
    moments = {
        "mean": f"if({is_constant}, min(value), avg(value))",
        "std": f"if({is_constant}, 0, stddev_pop(value))",
    }
    return aggregate_numeric_columns(complete_df, features, moments).withColumnRenamed(
        "column_name", "feature"
    )


def nonzero_scale(scale: Column) -> Column:
    """Replace a scale of 0 with 1 to avoid dividing a constant feature by zero."""
    return when(scale == 0, 1.0).otherwise(scale)


@dataclass(frozen=True)
class Scaler:
    """A standard scaler that stores each feature's fitted center and scale for reuse on any DataFrame."""

    centers: Mapping[str, float]
    spreads: Mapping[str, float]

    @classmethod
    def fit(cls, train: DataFrame, features: Sequence[str]) -> "Scaler":
        moments = {
            "mean": "if(stddev_pop({0}) = 0, min({0}), avg({0}))",
            "std": "stddev_pop({0})",
        }
        rows = aggregate_columns(train, features, moments).collect()
        return cls(
            {name: mean or 0.0 for name, mean, _ in rows},
            {name: std or 1.0 for name, _, std in rows},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: f"({quoted(name)} - {literal(center)}) / {literal(self.spreads[name])}"
            for name, center in self.centers.items()
        }
        return with_expressions(df, scaled_exprs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, center, self.spreads[name]) for name, center in self.centers.items()
        ]
        return create_small_df(
            spark, rows, "feature string, center double, spread double"
        )

"""A logistic regression model with its scaler, scored as a single column expression."""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, when

from holdfast.errors import EmptyModelError
from holdfast.functions.features import MODEL_FEATURES, is_complete
from holdfast.functions.sql_text import array_of, literal, quoted, sum_of
from holdfast.operators.scaling import Scaler
from holdfast.runtime import collect_at_most
from holdfast.schema import TABLE_SCHEMAS, ddl
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table, create_small_df

INTERCEPT = "intercept"
MAX_TERMS = 10_000
TABLE = "saved_linear_model"


class Term(NamedTuple):
    feature: str
    center: float
    spread: float
    weight: float

    @property
    def divisor(self) -> float:
        return self.spread or 1.0

    def at(self, value: float) -> float:
        return self.weight * (value - self.center) / self.divisor

    def over_column(self) -> str:
        """Return the term as a SQL expression over its unscaled feature column."""
        return f"{literal(self.weight)} * ({quoted(self.feature)} - {literal(self.center)}) / {literal(self.divisor)}"


def sigmoid(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


@dataclass(frozen=True)
class LinearModel:
    """A logistic model. Terms not in ``features``, such as retired ones, are evaluated at 0, and the intercept at 1."""

    terms: Sequence[Term]
    features: Sequence[str] = MODEL_FEATURES

    kind = "linear"

    @classmethod
    def from_table(
        cls, terms_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> "LinearModel":
        """Load a table of terms, ignoring rows with NaN or infinite values."""
        valid_df = terms_df.filter(is_complete(["center", "spread", "weight"])).select(
            *TABLE_SCHEMAS[TABLE]
        )
        terms = sorted(
            Term(*row) for row in collect_at_most(valid_df, MAX_TERMS, "model terms")
        )
        if not terms:
            raise EmptyModelError("the linear model has no usable rows")
        return cls(terms, features)

    @classmethod
    def load(
        cls, folder: Folder, features: Sequence[str] = MODEL_FEATURES
    ) -> "LinearModel":
        return cls.from_table(read_table(folder.spark, folder.path, TABLE), features)

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_small_df(spark, self.terms, ddl(TABLE))

    def save(self, folder: Folder) -> None:
        folder.write_table(f"{TABLE}.parquet", self.to_table(folder.spark))

    def digest(self) -> int:
        """Return a checksum that distinguishes this model from other linear models."""
        return zlib.crc32(repr(self.terms).encode())

    def feature_terms(self) -> list[Term]:
        return [term for term in self.terms if term.feature in self.features]

    def scaler(self) -> Scaler:
        """Return the scaler for all terms except the intercept, including retired features."""
        terms = [term for term in self.terms if term.feature != INTERCEPT]
        return Scaler(
            {term.feature: term.center for term in terms},
            {term.feature: term.divisor for term in terms},
        )

    def logit(self) -> Column:
        """Return the sum of all terms over unscaled feature columns, or null unless every feature is finite."""
        constants = [
            term.at(term.feature == INTERCEPT)
            for term in self.terms
            if term.feature not in self.features
        ]
        logit_expr = sum_of(
            [
                *(term.over_column() for term in self.feature_terms()),
                literal(sum(constants, 0.0)),
            ]
        )
        return when(is_complete(self.features), expr(f"nanvl({logit_expr}, NULL)"))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the churn ``probability`` column."""
        return df.withColumn("probability", sigmoid(self.logit()))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's absolute weight as its importance."""
        weights_df = self.to_table(spark).filter(col("feature") != INTERCEPT)
        return weights_df.select("feature", F.abs("weight").alias("importance"))

    def top_contributions(
        self, df: DataFrame, keep: Sequence[str], top_n: int
    ) -> DataFrame:
        """Return the ``top_n`` positive contributions per complete row, ranked from 1 with ties broken by feature name."""
        terms = sorted(self.feature_terms())
        contributions = array_of([term.over_column() for term in terms], "double")
        values = array_of([quoted(term.feature) for term in terms], "double")
        names = array_of([literal(term.feature) for term in terms], "string")
        # Only the values are sorted, so map the nth occurrence of a tied value back to the nth term with that value.
        matching_indices = f"filter(sequence(0, {len(terms) - 1}), term -> get(contributions, term) = contribution)"
        return (
            df.filter(is_complete(self.features))
            .selectExpr(
                *keep, f"{contributions} AS contributions", f"{values} AS values"
            )
            .selectExpr(
                "*", f"slice(sort_array(contributions, false), 1, {top_n}) AS top"
            )
            .selectExpr("*", "posexplode_outer(top) AS (place, contribution)")
            .filter("contribution > 0")
            .selectExpr(
                "*",
                f"{matching_indices}[place + 1 - int(array_position(top, contribution))] AS term",
            )
            .selectExpr(
                *keep,
                "place + 1 AS rank",
                f"{names}[term] AS feature",
                "values[term] AS feature_value",
                "contribution",
            )
        )

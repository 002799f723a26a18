"""Column profiling with exact summary statistics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructType

from holdfast.operators.order_statistics import exact_quantiles
from holdfast.operators.reshape import (
    unpivot_columns,
    non_finite_as_null,
    aggregate_columns,
)
from holdfast.runtime import run_concurrently
from holdfast.sources.tables import create_small_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

_SUMMARY_QUANTILES = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
_PROFILE_SCHEMA = """
    column_name string, column_no int, kind string, n_present bigint, n_missing bigint, mean double, std double,
    min_value double, p25 double, p50 double, p75 double, max_value double,
    n_unique bigint, top_value string, top_count bigint
"""

StatsByColumn = dict[str, dict[str, object]]


def summarize_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute present and missing counts, mean and sample stddev per column. Non-finite values count as missing."""
    aggregates = {
        "n_present": "count({0})",
        "n_missing": "count(*) - count({0})",
        "mean": "sum(double({0})) / nullif(count({0}), 0)",
        "std": "stddev_samp({0})",
    }
    return aggregate_columns(non_finite_as_null(df), columns, aggregates)


def summarize_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute present, missing and distinct counts and the mode per column, breaking ties by smallest value."""
    non_null_count = when(col("value").isNotNull(), col("count"))
    n_present = coalesce(F.sum(non_null_count), lit(0))
    value_counts = (
        unpivot_columns(df, columns, "string").groupBy("column_name", "value").count()
    )
    return value_counts.groupBy("column_name").agg(
        n_present.alias("n_present"),
        (F.sum("count") - n_present).alias("n_missing"),
        count("value").alias("n_unique"),
        min_by("value", struct(isnull("value"), -col("count"), "value")).alias(
            "top_value"
        ),
        F.max(non_null_count).alias("top_count"),
    )


def _collect_stats(summary: DataFrame) -> StatsByColumn:
    return {row.column_name: row.asDict() for row in summary.collect()}


def _five_number_summary(df: DataFrame, columns: Sequence[str]) -> StatsByColumn:
    quantiles = exact_quantiles(df, columns, list(_SUMMARY_QUANTILES.values()))
    return {
        name: dict(zip(_SUMMARY_QUANTILES, values, strict=True))
        for name, values in quantiles.items()
        if values
    }


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with the statistics for its ``kind``. Non-numeric columns are profiled as text."""
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    text_columns = [name for name in df.columns if name not in numeric_columns]
    jobs = (
        [
            partial(_five_number_summary, df, numeric_columns),
            partial(_collect_stats, summarize_numeric_columns(df, numeric_columns)),
        ]
        if numeric_columns
        else []
    )
    if text_columns:
        jobs.append(partial(_collect_stats, summarize_text_columns(df, text_columns)))

    profile = {}
    for position, name in enumerate(df.columns, 1):
        defaults = (
            {"kind": "number"}
            if name in numeric_columns
            else {"kind": "text", "n_unique": 0}
        )
        profile[name] = {
            "column_name": name,
            "column_no": position,
            "n_present": 0,
            "n_missing": 0,
            **defaults,
        }
    for stats_by_column in run_concurrently(df.sparkSession, jobs):
        for name, stats in stats_by_column.items():
            profile[name].update(stats)
    fields = StructType.fromDDL(_PROFILE_SCHEMA).names
    return create_small_df(
        df.sparkSession,
        [list(map(row.get, fields)) for row in profile.values()],
        _PROFILE_SCHEMA,
    )

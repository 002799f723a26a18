"""Churn rates and counts by customer segment. Input rows must have a label of 0 or 1."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    grouping,
    lit,
    row_number,
    try_divide,
    when,
)

from holdfast.functions.numeric import percent
from holdfast.functions.sql_text import as_columns, literal, quoted
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.reshape import inline_rows, unpivot_columns
from holdfast.schema import LABEL

# Dimensions used by the churn rate charts and the live segment table.
MAIN_SEGMENTS = (
    "geography",
    "gender",
    "card_type",
    "is_active_member",
    "num_of_products",
)
ALL_VALUES = "(all)"

_TOTAL_AGGREGATES = {"n_rows": "sum(n_rows)", "n_churned": "sum(n_churned)"}


def _aggregate_churn_counts(
    labelled_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count rows and churners grouped by ``columns``. Rollups start from these counts instead of the raw rows."""
    return labelled_df.groupBy(*columns).agg(
        *as_columns({"n_rows": "count(*)", "n_churned": f"count_if({LABEL} = 1)"})
    )


def _churn_rate(prefix: str = "") -> Column:
    return percent(col(f"{prefix}n_churned"), col(f"{prefix}n_rows"))


def segment_rates(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, churn count and churn rate per ``segment`` (each column value, including null)."""
    return (
        unpivot_columns(
            _aggregate_churn_counts(labelled_df, columns),
            columns,
            "string",
            keep=list(_TOTAL_AGGREGATES),
        )
        .groupBy("column_name", col("value").alias("segment"))
        .agg(*as_columns(_TOTAL_AGGREGATES))
        .withColumn("churn_rate_pct", _churn_rate())
    )


def rank_segments(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-null segments with their ``lift`` over the overall churn rate and ``rate_rank`` within the column."""
    rates_df = segment_rates(labelled_df, columns)
    # The null segment is not ranked, but is kept for now so that each column's totals cover the whole table.
    rank_input_df = rates_df.selectExpr(
        "*", "-churn_rate_pct AS descending", "int(segment IS NOT NULL) AS places"
    )
    return (
        with_running_totals(
            rank_input_df,
            ["column_name"],
            ["descending", "segment"],
            ["places", *_TOTAL_AGGREGATES],
        )
        .filter(col("segment").isNotNull())
        .select(
            *rates_df.columns,
            try_divide("churn_rate_pct", _churn_rate("total_")).alias("lift"),
            col("running_places").cast("int").alias("rate_rank"),
        )
    )


def segment_sizes(df: DataFrame, segments: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count the rows in each listed segment, including empty ones, and rank segments by size within each column."""
    count_rows = [
        {
            "column_name": literal(name),
            "segment": value,
            "n_rows": f"count_if({quoted(name)} = {value})",
        }
        for name, values in segments.items()
        for value in map(literal, values)
    ]
    size_window = Window.partitionBy("column_name").orderBy(desc("n_rows"), "segment")
    return df.select(inline_rows(count_rows)).withColumn(
        "count_rank", row_number().over(size_window)
    )


def churn_cube(labelled_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute churn rates for every subset of the dimensions, excluding rows with a missing dimension value."""
    counts_df = _aggregate_churn_counts(
        labelled_df.dropna(subset=list(dimensions)), dimensions
    )
    grouping_set = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in dimensions]
    )
    cube_df = counts_df.cube(*dimensions).agg(
        grouping_set.alias("subset"), *as_columns(_TOTAL_AGGREGATES)
    )
    return cube_df.select(
        when(col("subset") == "", "total").otherwise(col("subset")).alias("grouped_by"),
        *[
            coalesce(col(name).cast("string"), lit(ALL_VALUES)).alias(name)
            for name in dimensions
        ],
        "n_rows",
        "n_churned",
        _churn_rate().alias("churn_rate_pct"),
    )


def label_crosstab(labelled_df: DataFrame, column: str) -> DataFrame:
    """Return the count ``n`` per non-null value and label, including zeros, and its ``percent`` within the value."""
    counts_df = _aggregate_churn_counts(
        labelled_df.filter(col(column).isNotNull()), [column]
    )
    crosstab_df = counts_df.select(
        "*",
        inline_rows(
            [{LABEL: "0", "n": "n_rows - n_churned"}, {LABEL: "1", "n": "n_churned"}]
        ),
    )
    return crosstab_df.select(
        column, LABEL, "n", percent(col("n"), col("n_rows")).alias("percent")
    )

"""Approximate summaries with bounded error. Only fixed-size sketches are shuffled, not the raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, hll_sketch_estimate, inline, least

from holdfast.functions.sql_text import literals, quoted
from holdfast.operators.profile import QUARTILES
from holdfast.operators.reshape import (
    cast_columns,
    nan_as_null,
    non_finite_as_null,
    aggregate_columns,
    with_expressions,
)

# Quantile sketches have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 4000
# 2 ** 15 registers give distinct counts a standard error of about 0.6%.
DISTINCT_SKETCH_LG_K = 15


def approx_quartiles(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Return the exact count, min and max and the approximate quartiles of the finite values per column and group."""
    aggregates = {
        "n_values": "count({0})",
        "min_value": "min({0})",
        "max_value": "max({0})",
        "quartiles": f"percentile_approx({{0}}, array({literals(QUARTILES.values())}), {RANK_ACCURACY})",
    }
    quartiles = [
        get("quartiles", index).alias(name) for index, name in enumerate(QUARTILES)
    ]
    return (
        aggregate_columns(
            cast_columns(non_finite_as_null(df), columns, "double", group_by),
            columns,
            aggregates,
            group_by,
        )
        .filter(col("n_values") > 0)
        .select(
            "column_name", *group_by, "n_values", "min_value", *quartiles, "max_value"
        )
    )


def approx_distinct(df: DataFrame) -> DataFrame:
    """Return the exact non-missing count and the approximate distinct count of every column."""
    # Hash the values first because the HLL sketch rejects doubles and ignores empty strings.
    hashes = {
        name: f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        for name in df.columns
    }
    aggregates = {
        "n_present": "count({0})",
        "sketch": f"hll_sketch_agg({{0}}, {DISTINCT_SKETCH_LG_K})",
    }
    sketches_df = aggregate_columns(
        with_expressions(nan_as_null(df), hashes), df.columns, aggregates
    )
    estimate = least(hll_sketch_estimate("sketch"), "n_present")
    return sketches_df.select("column_name", "n_present", estimate.alias("n_distinct"))


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return every value found in at least ``min_support`` of a column's non-null rows, and none below half of that.

    The frequent-items sketch is sized so that its frequency error is less than a tenth of ``min_support``.
    """
    top_k = math.ceil(2 / min_support)
    max_items_tracked = math.ceil(40 / min_support)
    top_k_expr = f"CAST(approx_top_k({{0}}, {top_k}, {max_items_tracked}) AS array<struct<item string, n_estimate bigint>>)"
    return (
        aggregate_columns(df, columns, {"n_present": "count({0})", "top": top_k_expr})
        .select("column_name", "n_present", inline("top"))
        .filter(
            col("item").isNotNull()
            & (col("n_estimate") >= 0.75 * min_support * col("n_present"))
        )
        .select("column_name", "item", "n_present", "n_estimate")
    )

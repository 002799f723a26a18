"""Feature drift between a model's training data and the customers being scored."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log, when

from holdfast.functions.sql_text import is_finite, literal, quoted
from holdfast.operators.order_statistics import quantile_boundaries
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.reshape import unpivot_columns, with_expressions
from holdfast.operators.scaling import feature_moments, nonzero_scale
from holdfast.runtime import run_concurrently

# Lower bound on bin shares, which keeps the PSI term finite when a bin is empty on one side.
MIN_SHARE = 0.0001
NUMBER_BINS = 10


def _bin_number(value: str, cuts: Sequence[float]) -> str:
    """Build SQL for a finite value's bin index as a string: the number of ascending ``cuts`` below the value."""
    branches = [
        f"WHEN {value} <= {literal(cut)} THEN '{index}'"
        for index, cut in enumerate([*cuts, math.inf])
    ]
    return f"if({is_finite(value)}, CASE {' '.join(branches)} END, NULL)"


def _bin_shares(
    df: DataFrame,
    cuts: Mapping[str, Sequence[float]],
    texts: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Compute the ``share`` of each non-empty ``bin`` per group and column, and the group's row count ``n``.

    Shares are floored at ``MIN_SHARE``.
    """
    bin_exprs = {
        name: _bin_number(quoted(name), column_cuts)
        for name, column_cuts in cuts.items()
    }
    values = unpivot_columns(
        with_expressions(df, bin_exprs), [*cuts, *texts], "string", keep=by
    )
    counts = with_running_totals(
        values.groupBy(*values.columns).count(),
        [*by, "column_name"],
        ["value"],
        ["count"],
    )
    # Wrap the bin in a struct to make it a null-safe join key, so that the missing-value bin matches too.
    share = f"greatest(count / total_count, {literal(MIN_SHARE)})"
    return counts.selectExpr(
        *by,
        "column_name",
        "struct(value) AS bin",
        "total_count AS n",
        f"{share} AS share",
    )


def population_stability(
    baseline: DataFrame,
    current: DataFrame,
    period: str,
    numeric_cols: Sequence[str],
    cat_cols: Sequence[str],
) -> DataFrame:
    """Compute the population stability index ``psi`` of each column for each ``period`` of ``current``.

    Numeric columns are binned at the baseline's deciles; categorical columns get one bin per value. Each period
    starts from the PSI it would have if all baseline bins were empty in it, then adjusts for its non-empty bins.
    This avoids a cross join of periods and bins.
    """

    def psi_term(p: Column, q: Column) -> Column:
        return (q - p) * log(q / p)

    cuts = quantile_boundaries(baseline, numeric_cols, NUMBER_BINS)
    jobs = [
        partial(_bin_shares, baseline, cuts, cat_cols, []),
        partial(_bin_shares, current, cuts, cat_cols, [period]),
    ]
    baseline_shares, current_shares = run_concurrently(baseline.sparkSession, jobs)
    expected = baseline_shares.selectExpr("column_name", "bin", "share AS expected")
    min_share = lit(MIN_SHARE)
    all_empty_psi = expected.groupBy("column_name").agg(
        count("*").alias("n_bins"),
        F.sum(psi_term(col("expected"), min_share)).alias("all_empty"),
    )
    p = coalesce("expected", min_share)
    non_empty_psi = (
        current_shares.join(expected, ["column_name", "bin"], "left")
        .groupBy(period, "column_name", "n")
        .agg(
            count("expected").alias("n_shared"),
            F.sum(psi_term(p, col("share"))).alias("occupied"),
            F.sum(psi_term(p, min_share)).alias("not_empty"),
        )
    )
    empty_psi = when(col("n_shared") == col("n_bins"), 0.0).otherwise(
        col("all_empty") - col("not_empty")
    )
    return non_empty_psi.join(all_empty_psi, "column_name", "left").select(
        period, "column_name", "n", (col("occupied") + empty_psi).alias("psi")
    )


def feature_shift(
    training: DataFrame, serving: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the difference between each feature's serving and training means, in training standard deviations."""
    train_stats = feature_moments(training, features).toDF(
        "feature", "train_mean", "train_std"
    )
    serve_stats = feature_moments(serving, features).select(
        "feature", col("mean").alias("serve_mean")
    )
    shift = (col("serve_mean") - col("train_mean")) / nonzero_scale(col("train_std"))
    return train_stats.join(serve_stats, "feature").withColumn("shift", shift)

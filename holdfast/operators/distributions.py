"""Histograms and density curves of numeric columns for each class. Both take two scans and shuffle only bins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    avg,
    broadcast,
    col,
    count,
    exp,
    explode,
    first,
    floor,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    when,
)

from holdfast.functions.sql_text import is_finite
from holdfast.operators.reshape import unpivot_columns
from holdfast.schema import LABEL

# Bin width, in bandwidths, for pre-aggregating values before smoothing. The resulting density error is under 0.1%.
MERGE_WIDTH = 1 / 32

_CURVE_KEY = ["column_name", LABEL]


def _with_class_statistics(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot finite values and add per-class ``total`` and ``bandwidth`` and per-column bounds ``lo`` and ``hi``."""
    values = unpivot_columns(labelled_df, columns, "double", keep=[LABEL]).filter(
        is_finite("value")
    )
    column_window = Window.partitionBy("column_name")
    scotts_rule = stddev_samp("value") * F.pow(count("*"), -0.2)
    statistics = values.groupBy(*_CURVE_KEY).agg(
        count("*").alias("total"),
        when(F.min("value") < F.max("value"), scotts_rule).alias("bandwidth"),
        F.min(F.min("value")).over(column_window).alias("lo"),
        F.max(F.max("value")).over(column_window).alias("hi"),
    )
    # Safe to broadcast: the statistics have only two rows per column.
    return values.join(broadcast(statistics), _CURVE_KEY)


def _aggregate_by_bin(
    values: DataFrame, bin_no: Column, *aggregates: Column
) -> DataFrame:
    """Count values as ``n`` per column, class and ``bin``, keeping the class statistics."""
    statistics = [
        any_value(name).alias(name) for name in ("total", "bandwidth", "lo", "hi")
    ]
    return values.groupBy(*_CURVE_KEY, bin_no.alias("bin")).agg(
        count("*").alias("n"), *statistics, *aggregates
    )


def class_histograms(
    labelled_df: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Return the non-empty histogram bins for each column and class.

    Both classes use the same bin edges, and each histogram is normalised to an area of 1.
    """
    lo, span = col("lo"), col("hi") - col("lo")
    bin_no = when(
        span > 0, least(floor(bins * (col("value") - lo) / span), lit(bins - 1))
    ).otherwise(0)
    width = when(span > 0, span / bins).otherwise(1.0)
    return _aggregate_by_bin(
        _with_class_statistics(labelled_df, columns), bin_no.cast("int")
    ).select(
        *_CURVE_KEY,
        "bin",
        (lo + col("bin") * width).alias("bin_start"),
        (lo + (col("bin") + 1) * width).alias("bin_end"),
        "n",
        (col("n") / (col("total") * width)).alias("density"),
    )


def class_densities(
    labelled_df: DataFrame, columns: Sequence[str], n_points: int = 200
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per column and class on an evenly spaced grid, using Scott's rule.

    Values are pre-aggregated into bins sized by the bandwidth rather than the range, so an outlier that widens
    the range doesn't reduce accuracy. A class whose values are all equal has no curve.
    """
    lo, bandwidth = col("lo"), col("bandwidth")
    values = _with_class_statistics(labelled_df, columns).filter(bandwidth > 0)
    binned = _aggregate_by_bin(
        values,
        rint(col("value") / (bandwidth * MERGE_WIDTH)),
        avg("value").alias("center"),
    )
    distance = (col("x") - col("center")) / bandwidth
    kernel = exp(-0.5 * distance * distance) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        binned.withColumn("point_no", explode(sequence(lit(0), lit(n_points - 1))))
        .withColumn("x", lo + col("point_no") * (col("hi") - lo) / (n_points - 1))
        .groupBy(*_CURVE_KEY, "point_no")
        .agg(
            first("x").alias("x"),
            first("bandwidth").alias("bandwidth"),
            F.sum(col("n") / col("total") * kernel).alias("density"),
        )
    )

"""Intervals around ROC-AUC: hard bounds from sketches, and confidence intervals from the bootstrap."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    min_by,
    percentile,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from holdfast.functions.numeric import floor_div
from holdfast.functions.sql_text import as_columns
from holdfast.operators.metrics import area_under_roc, class_sizes
from holdfast.operators.ordering import with_running_totals, with_row_number
from holdfast.runtime import checkpointed, shuffle_partitions
from holdfast.schema import LABEL, SEED

SKETCH_POINTS = 1000
SKETCH_ACCURACY = 10_000
# Number of distinct scores that one bootstrap task resamples at a time.
BLOCK_SCORES = 2048


def sketched_auc(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Estimate ROC-AUC with guaranteed lower and upper bounds, in one scan and without ranking rows.

    Each class is approximated by ``SKETCH_POINTS`` evenly spaced quantiles. The error in its CDF is at most half
    a quantile step plus the sketch's rank error, regardless of ties or skew in the scores. The ROC-AUC error is
    at most the sum of the two classes' CDF errors.
    """
    midpoints = ", ".join(
        f"{(step + 0.5) / SKETCH_POINTS!r}D" for step in range(SKETCH_POINTS)
    )
    cdf_error = 0.5 / SKETCH_POINTS + 2 / SKETCH_ACCURACY
    sketches = predictions.groupBy(*by, LABEL).agg(
        count("*").alias("n"),
        percentile_approx(
            "probability", expr(f"array({midpoints})"), SKETCH_ACCURACY
        ).alias("points"),
    )
    sizes = {
        "n_stayed": f"max(if({LABEL} = 0, n, 0))",
        "n_churned": f"max(if({LABEL} = 1, n, 0))",
    }
    point_counts = (
        sketches.withColumn("point", explode("points"))
        .groupBy(*by, "point")
        .agg(*class_sizes(), *as_columns(sizes))
    )
    estimates = (
        point_counts.withColumn(
            "running_stayed",
            F.sum("stayed").over(Window.partitionBy(*by).orderBy("point")),
        )
        .groupBy(*by)
        .agg(*[F.max(name).alias(name) for name in sizes], area_under_roc())
    )
    low = col("roc_auc") - 2 * cdf_error
    high = col("roc_auc") + 2 * cdf_error
    return estimates.withColumns(
        {
            "auc_low": when(low < 0, 0.0).otherwise(low),
            "auc_high": when(high > 1, 1.0).otherwise(high),
        }
    )


def _resample_block(
    block: pa.Table, keys: Sequence[str], n_resamples: int, seed: int
) -> pa.Table:
    """Compute class counts and the Mann-Whitney U (``wins``) per resample for a block of consecutive scores.

    Resample 0 is the original data.
    """
    block = block.sort_by("probability")
    rng = np.random.default_rng([seed, block["block_seed"][0].as_py() % 2**64])
    churned, stayed = (
        np.vstack([counts, rng.poisson(counts, (n_resamples, len(counts)))]).astype(
            float
        )
        for counts in (block["churned"].to_numpy(), block["stayed"].to_numpy())
    )
    u_statistic = (churned * (stayed.cumsum(axis=1) - stayed / 2)).sum(axis=1)
    return pa.table(
        {
            **{name: pa.repeat(block[name][0], n_resamples + 1) for name in keys},
            "resample": np.arange(n_resamples + 1),
            "churned": churned.sum(axis=1),
            "stayed": stayed.sum(axis=1),
            "wins": u_statistic,
        }
    )


def bootstrap_auc(
    predictions: DataFrame,
    by: Sequence[str],
    n_resamples: int = 300,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute exact ROC-AUC and a Poisson bootstrap percentile interval for groups that have both classes.

    Each resample gives every row a Poisson(1) weight, so k tied rows need a single Poisson(k) draw. Scores are
    split into blocks by rank. Each block is resampled independently and reduced to three partial aggregates per
    resample, which are then merged across blocks. The draws don't depend on how the data is partitioned.
    """
    keys = [*by, "block"]
    score_counts = predictions.groupBy(*by, "probability").agg(*class_sizes())
    blocks = (
        with_row_number(score_counts, by, ["probability"])
        .withColumn("block", floor_div(col("position") - 1, BLOCK_SCORES))
        .select(
            *keys,
            xxhash64(*keys).alias("block_seed"),
            "probability",
            "churned",
            "stayed",
        )
        # Set the partition count explicitly, or AQE would coalesce these small but compute-heavy partitions.
        .repartition(shuffle_partitions(predictions.sparkSession), *keys)
    )
    stats_schema = StructType.fromDDL(
        "resample bigint, churned double, stayed double, wins double"
    )
    resampled = blocks.groupBy(*keys).applyInArrow(
        lambda block: _resample_block(block, keys, n_resamples, seed),
        StructType([blocks.schema[name] for name in keys] + stats_schema.fields),
    )
    aucs = (
        with_running_totals(
            checkpointed(resampled), [*by, "resample"], ["block"], ["stayed"]
        )
        .groupBy(*by, "resample")
        .agg(
            F.sum(col("churned") + col("stayed")).cast("bigint").alias("n_cases"),
            area_under_roc("wins"),
        )
    )
    resampled_auc = when(col("resample") > 0, col("roc_auc"))
    tail_prob = (1 - confidence) / 2
    intervals = aucs.groupBy(*by).agg(
        min_by("n_cases", "resample").alias("n_cases"),
        min_by("roc_auc", "resample").alias("roc_auc"),
        percentile(resampled_auc, tail_prob).alias("auc_low"),
        percentile(resampled_auc, 1 - tail_prob).alias("auc_high"),
    )
    return intervals.filter(col("roc_auc").isNotNull())

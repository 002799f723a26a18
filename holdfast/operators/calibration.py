"""Isotonic calibration: the non-decreasing mapping from score to churn rate that best fits the observed labels."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lag,
    lead,
    lit,
    struct,
    when,
)

from holdfast.operators.joins import lookup_join
from holdfast.schema import LABEL

# Number of equal-width buckets over [0, 1], used to join scores to their segment of the calibration curve.
CELLS = 256
_POOL_SCHEMA = (
    "model_name string, low double, high double, churned bigint, cases bigint"
)


def _pool_adjacent_violators(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge adjacent pools, sorted by ascending score, until each model's churn rate is strictly increasing."""
    pools, schema = [], None
    for batch in batches:
        schema = batch.schema
        for model, low, high, churned, count in zip(
            *batch.to_pydict().values(), strict=True
        ):
            while (
                pools
                and pools[-1][0] == model
                and pools[-1][3] * count >= churned * pools[-1][4]
            ):
                _, low, _, prev_churned, prev_count = pools.pop()
                churned = churned + prev_churned
                count = count + prev_count
            pools.append((model, low, high, churned, count))
    if pools:
        yield pa.record_batch(list(map(list, zip(*pools, strict=True))), schema)


def fit_calibration(predictions: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model, as pools of scores from ``low`` to ``high`` with their ``churn_rate``.

    Adjacent pools can be merged in any order, so each task first pools its own range partition. That leaves one pool
    per distinct rate in each partition, few enough to merge in a second pass per model.
    """
    counts = predictions.groupBy("model_name", F.abs("probability").alias("low")).agg(
        F.sum(LABEL).alias("churned"), F.count("*").alias("cases")
    )
    ordered = counts.selectExpr(
        "model_name", "low", "low AS high", "churned", "cases"
    ).orderBy("model_name", "low")
    partial_pools = ordered.mapInArrow(
        _pool_adjacent_violators, _POOL_SCHEMA
    ).repartition("model_name")
    pools = partial_pools.sortWithinPartitions("model_name", "low").mapInArrow(
        _pool_adjacent_violators, _POOL_SCHEMA
    )
    return pools.withColumn("churn_rate", col("churned") / col("cases"))


def calibrate(scores: DataFrame, pools: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` by interpolating linearly between pools.

    The value is constant within a pool, clipped outside the fitted range, and null for models with no calibration.
    """
    knots = pools.selectExpr(
        "model_name",
        "explode(array_distinct(array(low, high))) AS x",
        "churn_rate AS y",
    )
    window = Window.partitionBy("model_name").orderBy("x")
    next_x, next_y = (lead(name).over(window) for name in ("x", "y"))
    segment = struct(
        when(lag("x").over(window).isNull(), 0.0).otherwise(col("x")).alias("start"),
        "x",
        "y",
        coalesce(next_x, lit(2.0)).alias("next_x"),
        coalesce(next_y, "y").alias("next_y"),
    )
    bucket_expr = f"explode(sequence(floor(piece.start * {CELLS}), floor(least(piece.next_x, 1) * {CELLS}))) AS cell"
    bucketed_segments = knots.select("model_name", segment.alias("piece")).selectExpr(
        "*", bucket_expr
    )
    lookup = bucketed_segments.groupBy("model_name", "cell").agg(
        collect_list("piece").alias("pieces")
    )

    bucketed_scores = scores.withColumn("cell", floor(col("probability") * CELLS))
    joined = lookup_join(bucketed_scores, lookup, ["model_name", "cell"]).selectExpr(
        *scores.columns,
        "array_max(filter(pieces, piece -> piece.start <= probability)) AS at",
    )
    interpolation_expr = "at.y + (at.next_y - at.y) * (greatest(probability - at.x, 0) / (at.next_x - at.x))"
    return joined.selectExpr(
        *scores.columns, f"{interpolation_expr} AS calibrated_probability"
    )

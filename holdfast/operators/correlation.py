"""Pairwise Pearson correlations over rows where both values are finite, and label leakage detection."""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    max_by,
    signum,
    when,
)

from holdfast.functions.sql_text import as_columns
from holdfast.operators.reshape import cast_columns, aggregate_numeric_columns
from holdfast.schema import LABEL
from holdfast.sources.tables import create_small_df

LEAK_THRESHOLD = 0.99

_MOMENT_SCHEMA = "pair bigint, n double, mean_a double, mean_b double, aa double, bb double, ab double"
# Pearson's coefficient from centred sums of squares and products; null if either column is constant.
_COEFFICIENT = (
    "if(aa > 0 AND bb > 0, greatest(-1D, least(1D, ab / (sqrt(aa) * sqrt(bb)))), NULL)"
)


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry (a, b) is computed over the rows where both a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_block_moments(block: np.ndarray) -> _Moments:
    """Compute moments for rows with the same null pattern. Shifting by the first row keeps constant columns exact."""
    finite_mask = np.isfinite(block[0])
    pair_mask = np.outer(finite_mask, finite_mask)
    values = np.where(finite_mask, block, 0.0)
    shifted = values - values[0]
    offset = shifted.mean(axis=0)
    shifted -= offset
    products = shifted.T @ shifted
    means = values[0] + offset
    squares = np.diag(products)
    return _Moments(
        len(block) * pair_mask,
        means[:, None] * pair_mask,
        squares[:, None] * pair_mask,
        products,
    )


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    weighted_delta = delta * left.n * right_weight
    return _Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + weighted_delta * delta,
        left.products + right.products + weighted_delta * delta.T,
    )


def _group_by_null_pattern(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Group the rows of a batch by which columns are null or non-finite."""
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    patterns = np.packbits(np.isfinite(values), axis=1)
    order = np.lexsort(patterns.T)
    group_starts = np.flatnonzero(np.diff(patterns[order], axis=0).any(axis=1)) + 1
    return np.split(values[order], group_starts) if len(values) else []


def _partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for moments in map(_compute_block_moments, _group_by_null_pattern(batch)):
            total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        pairs = np.flatnonzero(total.n)
        matrices = {
            "n": total.n.astype(float),
            "mean_a": total.mean,
            "mean_b": total.mean.T,
            "aa": total.squares,
            "bb": total.squares.T,
            "ab": total.products,
        }
        yield pa.record_batch(
            {
                "pair": pairs,
                **{name: matrix.ravel()[pairs] for name, matrix in matrices.items()},
            }
        )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n_pairs`` and ``correlation`` for every ordered pair of columns in one scan.

    One SQL aggregate per pair would mean hundreds of them. Instead, each task computes the moments of all pairs
    with matrix products over its partition, and Spark merges the partial results.
    """
    partial_moments = cast_columns(df, columns, "double").mapInArrow(
        _partition_moments, _MOMENT_SCHEMA
    )
    # Centre on the largest partition's means so that offsets are small, and exactly zero for a constant column.
    pair_window = Window.partitionBy("pair")
    offsets = {
        side: col(f"mean_{side}") - max_by(f"mean_{side}", "n").over(pair_window)
        for side in "ab"
    }
    centred_sums = {
        x + y: f"sum({x}{y} + n * {x} * {y}) - sum(n * {x}) * sum(n * {y}) / sum(n)"
        for x, y in ("aa", "bb", "ab")
    }
    correlations = (
        partial_moments.withColumns(offsets)
        .groupBy("pair")
        .agg(*as_columns({"n_pairs": "bigint(sum(n))", **centred_sums}))
        .withColumn("correlation", expr(_COEFFICIENT))
    )
    feature_pairs = create_small_df(
        df.sparkSession,
        [(index, a, b) for index, (a, b) in enumerate(product(columns, repeat=2))],
        "pair bigint, feature_a string, feature_b string",
    )
    on_diagonal = col("feature_a") == col("feature_b")
    return feature_pairs.join(correlations, "pair", "left").select(
        "feature_a",
        "feature_b",
        coalesce("n_pairs", lit(0)).alias("n_pairs"),
        when(on_diagonal, signum("correlation"))
        .otherwise(col("correlation"))
        .alias("correlation"),
    )


def scan_for_leaks(
    labelled_df: DataFrame, columns: Sequence[str], threshold: float = LEAK_THRESHOLD
) -> DataFrame:
    """Compute each column's agreement rate and absolute correlation with the label.

    A column is ``flagged`` for label leakage if either metric reaches ``threshold``.
    """
    aggregates = {
        "n_pairs": "count(value)",
        "agreement": f"try_divide(count_if(value = {LABEL}), count(value))",
        "aa": f"if(min(value) < max(value), regr_sxx({LABEL}, value), 0)",
        "bb": f"regr_syy({LABEL}, value)",
        "ab": f"regr_sxy({LABEL}, value)",
    }
    return (
        aggregate_numeric_columns(labelled_df, columns, aggregates, keep=[LABEL])
        .selectExpr(
            "column_name",
            "n_pairs",
            "agreement",
            f"abs({_COEFFICIENT}) AS abs_correlation",
        )
        .fillna(0, ["n_pairs"])
        .withColumn(
            "flagged", greatest("agreement", "abs_correlation", lit(0.0)) >= threshold
        )
    )

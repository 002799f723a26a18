"""Exact Shapley values of a forest's predicted probability, with absent features marginalized by node weight.

A leaf's value function is a product over the features on its path: a present feature contributes 1 if the row
satisfies its conditions and 0 otherwise, and an absent one the fraction of weight that follows the path. The Shapley
value of such a product is the integral of a polynomial (Owen, "Multilinear Extensions of Games", 1972), which
Gauss-Legendre quadrature computes exactly. Rows that satisfy the same conditions share one computation.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, posexplode_outer

from holdfast.models.forest import ForestModel
from holdfast.models.trees import Trees


class _PathCondition(NamedTuple):
    """A path's condition on one feature, ``low < value <= high``, and the fraction of weight that satisfies it."""

    low: float = -np.inf
    high: float = np.inf
    cover: float = 1.0


def _leaves(trees: Trees) -> Iterator[tuple[float, dict[int, _PathCondition]]]:
    """Yield each reachable leaf's churn share and its path conditions, keyed by feature index."""
    stack = [(root, {}) for root in trees.roots]
    while stack:
        node, path = stack.pop()
        feature = trees.feature[node]
        threshold = trees.threshold[node]
        if feature < 0:
            yield trees.share[node], path
            continue
        left, right = trees.children[node]
        total_weight = trees.weight[left] + trees.weight[right]
        left_fraction = trees.weight[left] / total_weight if total_weight > 0 else 0.5
        low, high, cover = path.get(feature, _PathCondition())
        stack.append(
            (
                left,
                {
                    **path,
                    feature: _PathCondition(
                        low, min(high, threshold), cover * left_fraction
                    ),
                },
            )
        )
        stack.append(
            (
                right,
                {
                    **path,
                    feature: _PathCondition(
                        max(low, threshold), high, cover * (1 - left_fraction)
                    ),
                },
            )
        )


def _unit_leaf_shapley_values(
    satisfied: np.ndarray, cover: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute Shapley values for a leaf with value 1. ``satisfied`` has one row per feature and one column per pattern."""
    delta = satisfied - cover
    factors = cover[..., None] + delta[..., None] * (points + 1) / 2
    leave_one_out_products = np.ones_like(factors)
    leave_one_out_products[1:] = np.cumprod(factors[:-1], axis=0)
    leave_one_out_products[:-1] *= np.cumprod(factors[:0:-1], axis=0)[::-1]
    return delta * (leave_one_out_products @ weights) / 2


def _contribution_sums(
    trees: Trees, values: np.ndarray, players: Sequence[str]
) -> np.ndarray:
    sums = np.zeros((len(players), len(values)))
    values_by_feature = np.ascontiguousarray(values.T)
    quadratures = [
        np.polynomial.legendre.leggauss(order + 1)
        for order in range((len(players) + 1) // 2)
    ]
    for leaf_value, path in _leaves(trees):
        if not path:
            continue
        low, high, cover = np.array(list(path.values())).T[..., None]
        bits = np.arange(len(path))
        path_values = values_by_feature[list(path)]
        pattern_codes, patterns = pd.factorize(
            (1 << bits) @ ((low < path_values) & (path_values <= high))
        )
        shap = leaf_value * _unit_leaf_shapley_values(
            (patterns >> bits[:, None]) & 1, cover, *quadratures[(len(path) - 1) // 2]
        )
        for feature, shap_by_pattern in zip(path, shap, strict=True):
            sums[players.index(trees.names[feature])] += shap_by_pattern.take(
                pattern_codes
            )
    return sums


def shapley_values(
    forest: ForestModel, df: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return ``base_value`` and ``contribution`` for each complete row and each feature used in a split.

    The base value and a row's contributions sum to its predicted probability.
    """
    split_features, base_sum = set(), 0.0
    for trees in forest.parts():
        for leaf_value, path in _leaves(trees):
            split_features.update(trees.names[feature] for feature in path)
            base_sum += float(
                leaf_value * np.prod([condition.cover for condition in path.values()])
            )
    players = sorted(split_features)
    sums_df = forest.sum_over_trees(df, partial(_contribution_sums, players=players))
    exploded_df = sums_df.select(
        *keep, posexplode_outer("sums").alias("player", "sum")
    ).dropna(subset="player")
    return exploded_df.select(
        *keep,
        get(lit(players).cast("array<string>"), "player").alias("feature"),
        lit(base_sum / forest.tree_count).alias("base_value"),
        (col("sum") / forest.tree_count).alias("contribution"),
    )

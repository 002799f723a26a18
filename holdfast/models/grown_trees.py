"""Build forests from ``deep_trees`` output by taking the first N trees and pruning them to a given depth.

Random sampling does not depend on the tree count or depth, so the result equals a forest trained with those settings.
Each row traverses each tree once, regardless of how many forests score it.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, get, posexplode_outer, when

from holdfast.errors import TooManyRowsError
from holdfast.functions.features import is_complete
from holdfast.functions.sql_text import literals, quoted
from holdfast.models.deep_trees import class_weights, assemble_tree
from holdfast.models.forest import (
    MAX_NODES,
    MAX_TREES,
    PART_NODES,
    BROADCAST_LOCK,
    ForestModel,
)
from holdfast.models.trees import LEVELS_PER_PASS
from holdfast.operators.reshape import with_pushdown_barrier
from holdfast.runtime import collect_at_most
from holdfast.schema import LABEL

# A forest's (number of trees, maximum depth).
Shape = tuple[int, int]

_NODES = "tree bigint, node bigint, feature int, threshold double, node_weight double, churn_share double"
_PACKED = "tree bigint, steps binary, shares binary, picks binary"


@dataclass(frozen=True)
class _TreePruner:
    """Executor-side pruning, packing and scoring of trees. The k-th split has children at indices 2k + 1 and 2k + 2.

    Each node is bit-packed into one integer, called a step. From high to low bits, it holds the left child index, the
    complement of the split bin, and the feature index. Adding a bin above the split bin carries into the child index
    and selects the right child. A leaf's step points to itself.
    """

    thresholds: np.ndarray
    weights: Mapping[int, float]

    @property
    def _bin_shift(self) -> int:
        return len(self.thresholds).bit_length()

    @property
    def _child_shift(self) -> int:
        return self._bin_shift + self.thresholds.shape[1].bit_length()

    def _cut(self, nodes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Prune a tree to ``depth`` and merge sibling leaves that predict the same class.

        Return a mask of the remaining splits and an index mapping each node to itself or the leaf it collapsed into.
        """
        retained, churned = class_weights(nodes, self.weights)
        is_churn = churned > retained
        parents = np.flatnonzero(nodes["feature"] >= 0)
        bounds = np.searchsorted(
            nodes["node"][parents],
            2 ** np.arange(1, int(nodes["node"][-1]).bit_length()),
        )
        levels = np.split(
            np.stack([parents, 2 * np.arange(len(parents)) + 1]), bounds, axis=1
        )
        is_split = np.zeros(len(nodes), bool)
        node_map = np.arange(len(nodes))
        for parent, left in reversed(levels[:depth]):
            is_split[parent] = (
                is_split[left]
                | is_split[left + 1]
                | (is_churn[left] != is_churn[left + 1])
            )
        for level in levels:
            parent, left = level[:, ~is_split[level[0]]]
            node_map[left] = node_map[left + 1] = node_map[parent]
        return is_split, node_map

    def node_table(self, fragments: pa.Table, depth: int) -> pa.Table:
        tree, nodes = assemble_tree(fragments)
        is_split, node_map = self._cut(nodes, depth)
        retained, churned = class_weights(nodes, self.weights)
        columns = {
            "tree": np.full(len(nodes), tree),
            "node": nodes["node"].copy(),
            "feature": pa.array(nodes["feature"].copy(), mask=~is_split),
            "threshold": pa.array(
                self.thresholds[nodes["feature"], nodes["bin"]], mask=~is_split
            ),
            "node_weight": retained + churned,
            "churn_share": churned / (retained + churned),
        }
        return pa.table(columns).filter(node_map == np.arange(len(nodes)))

    def pack(self, fragments: pa.Table, depths: Sequence[int]) -> pa.Table:
        """Serialize a tree as ``steps``, distinct churn ``shares`` and ``picks`` (a share index per depth and node)."""
        tree, nodes = assemble_tree(fragments)
        is_split = nodes["feature"] >= 0
        first_right_bin = (nodes["bin"].astype(np.int64) + 1) << self._bin_shift
        split_steps = (
            (2 * np.cumsum(is_split) << self._child_shift)
            - first_right_bin
            + nodes["feature"]
        )
        steps = np.where(
            is_split, split_steps, np.arange(len(nodes)) << self._child_shift
        )
        retained, churned = class_weights(nodes, self.weights)
        shares, inverse = np.unique(churned / (retained + churned), return_inverse=True)
        share_idx = np.array(
            [inverse[self._cut(nodes, depth)[1]] for depth in depths],
            np.min_scalar_type(len(shares)),
        )
        arrays = {"steps": steps, "shares": shares, "picks": share_idx}
        return pa.table(
            {
                "tree": [tree],
                **{name: [array.tobytes()] for name, array in arrays.items()},
            }
        )

    def mean_shares(
        self, chunks: Sequence[pa.Table], values: np.ndarray, shapes: Sequence[Shape]
    ) -> np.ndarray:
        """Return mean churn shares, one column per shape. The trees must be packed for the depths in ``shapes``."""
        depths = _distinct_depths(shapes)
        bins = (
            np.column_stack([*map(np.searchsorted, self.thresholds, values.T)])
            << self._bin_shift
        )
        bins = bins.astype(np.min_scalar_type(-(2**self._child_shift)))
        trees = pa.concat_tables(chunks)
        sums = np.zeros((len(depths), len(values)))
        sums_by_size = {}
        sizes = sorted({size for size, _ in shapes})
        tree_ids = trees["tree"].to_numpy()
        order = np.argsort(tree_ids)
        for size, tree_idx in zip(
            sizes,
            np.split(order, np.searchsorted(tree_ids[order], sizes[:-1])),
            strict=True,
        ):
            for i in tree_idx.tolist():
                steps, shares, share_idx = (
                    trees[name][i].as_buffer() for name in ("steps", "shares", "picks")
                )
                shares = np.frombuffer(shares)
                share_idx = np.frombuffer(
                    share_idx, np.min_scalar_type(len(shares))
                ).reshape(len(depths), -1)
                sums += shares.take(
                    share_idx.take(
                        self._leaves(np.frombuffer(steps, np.int64), bins), axis=1
                    )
                )
            sums_by_size[size] = sums.copy()
        return np.column_stack(
            [sums_by_size[size][depths.index(depth)] / size for size, depth in shapes]
        )

    def _leaves(self, steps: np.ndarray, bins: np.ndarray) -> np.ndarray:
        take = partial(np.ndarray.take, mode="wrap")
        child_shift = self._child_shift
        feature_mask = 2**self._bin_shift - 1
        row_idx = np.arange(len(bins))
        leaf_idx = np.zeros(len(bins), np.intp)
        step = np.full(len(bins), steps[0])
        while len(active_idx := np.flatnonzero(step & (2**child_shift - 1) != 0)):
            row_idx = take(row_idx, active_idx)
            step = take(step, active_idx)
            row_starts = row_idx * bins.shape[1]
            for _ in range(LEVELS_PER_PASS):
                node_idx = (
                    step + take(bins, row_starts + (step & feature_mask))
                ) >> child_shift
                step = take(steps, node_idx)
            leaf_idx[row_idx] = node_idx
        return leaf_idx


def _distinct_depths(shapes: Sequence[Shape]) -> list[int]:
    return sorted({depth for _, depth in shapes})


@dataclass(frozen=True, eq=False)
class GrownTrees:
    """Materialized tree fragments from ``grow_deep_trees``, with the training bin thresholds and class weights."""

    pieces: DataFrame
    thresholds: np.ndarray
    weights: Mapping[int, float]
    features: Sequence[str]

    def forest(self, trees: int, depth: int) -> "GrownForest":
        pruner = _TreePruner(self.thresholds, self.weights)
        pruned_df = self._by_tree(range(trees)).applyInArrow(
            lambda group: pruner.node_table(group, depth), _NODES
        )
        nodes_df = pruned_df.selectExpr(
            "'tree_' || lpad(tree + 1, 6, '0') AS tree_name",
            "'T' || replace(replace(substr(bin(node), 2), '0', 'L'), '1', 'R') AS node_path",
            f"get(array({literals(self.features)}), feature) AS feature",
            "threshold",
            "node_weight",
            "churn_share",
        )
        return GrownForest(nodes_df, self.features, grown=self, shape=(trees, depth))

    def score(self, df: DataFrame, shape: Shape) -> DataFrame:
        probability = get(self._probabilities(self._ship([shape]), [shape]), 0)
        scored_df = df.withColumn(
            "probability", when(is_complete(self.features), probability)
        )
        return with_pushdown_barrier(scored_df, ["probability"])

    @contextmanager
    def cases(
        self, valid_df: DataFrame, shapes: Sequence[Shape], name: str
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame of labels and ``probability`` per row and shape, with the shape index in column ``name``.

        The broadcast trees are destroyed when the context exits.
        """
        broadcasts = self._ship(shapes)
        try:
            scored_df = valid_df.select(
                LABEL, self._probabilities(broadcasts, shapes).alias("probabilities")
            )
            yield scored_df.select(
                LABEL, posexplode_outer("probabilities").alias(name, "probability")
            )
        finally:
            for broadcast in broadcasts:
                broadcast.destroy()

    def _by_tree(self, trees: range) -> GroupedData:
        df = self.pieces.filter(col("tree").between(trees.start, trees.stop - 1))
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, "tree"
        ).groupBy("tree")

    def _ship(self, shapes: Sequence[Shape]) -> list[Broadcast]:
        """Broadcast the packed trees for ``shapes`` in chunks of at most ``PART_NODES`` nodes, or of a single tree."""
        pruner = _TreePruner(self.thresholds, self.weights)
        depths = _distinct_depths(shapes)
        n_trees = max(shapes)[0]
        sizes_df = (
            self.pieces.filter(col("tree") < n_trees).groupBy("tree").sum("n_nodes")
        )
        sizes = [size for _, size in collect_at_most(sizes_df, MAX_TREES, "trees")]
        if sum(sizes) > MAX_NODES:
            raise TooManyRowsError(f"more than {MAX_NODES} nodes in one forest")

        def broadcast_chunk(trees: range) -> Broadcast:
            packed_df = self._by_tree(trees).applyInArrow(
                lambda group: pruner.pack(group, depths), _PACKED
            )
            with BROADCAST_LOCK:
                return packed_df.sparkSession.sparkContext.broadcast(
                    packed_df.toArrow()
                )

        chunk_size = max(1, PART_NODES // max(sizes, default=1))
        return [
            broadcast_chunk(range(i, min(i + chunk_size, n_trees)))
            for i in range(0, n_trees, chunk_size)
        ]

    def _probabilities(
        self, broadcasts: Sequence[Broadcast], shapes: Sequence[Shape]
    ) -> Column:
        pruner = _TreePruner(self.thresholds, self.weights)
        n_features = len(self.features)

        @arrow_udf("array<double>")
        def apply_trees(rows: pa.Array) -> pa.Array:
            values = (
                rows.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(rows), n_features)
            )
            means = pruner.mean_shares(
                [broadcast.value for broadcast in broadcasts], values, shapes
            )
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * len(shapes), means.ravel()
            )

        return apply_trees(
            F.array(*[col(quoted(name)).cast("double") for name in self.features])
        )


@dataclass(frozen=True, kw_only=True)
class GrownForest(ForestModel):
    """Forest that scores directly from its source ``GrownTrees``. The node table is evaluated lazily."""

    grown: GrownTrees
    shape: Shape

    def score(self, df: DataFrame) -> DataFrame:
        return self.grown.score(df, self.shape)

"""Train random forest trees that are too large for MLlib, which allocates a full histogram per node regardless of size.

The algorithm matches MLlib: Poisson bootstrap and the best Gini split over a random feature subset per node. Large
nodes are split using histograms aggregated across tasks. Rows are then shuffled by tree and node, and each group is
grown into a complete subtree. All randomness comes from hashing the seed, the tree ID and the row or node ID.
``grown_trees`` builds forests from the result.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from holdfast.runtime import checkpointed
from holdfast.sources.tables import create_small_df

# Maximum number of bootstrap samples in a subtree that is grown within a single task.
SUBTREE_ROWS = 65_536
# Approximate number of trees to finish, or large nodes to split, per task.
TREES_PER_TASK = 50
# Use a dense histogram up to this many cells per input value; above that, use sort-based aggregation.
CELLS_PER_VALUE = 16

# A row is stored as its bin indices plus a tag: the bootstrap count in the low COPY_BITS bits and the label above them.
COPY_BITS = 4
_MARK_BITS = COPY_BITS + 1
# A tally packs the class counts (retained in the low 32 bits, churned in the high bits), so one sum aggregates both.
_TALLY_OF_MARK = np.array(
    [count << 32 * label for label in (0, 1) for count in range(2**COPY_BITS)]
)
_POISSON_EDGES = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(2**COPY_BITS - 1)]
).astype(np.uint64)
_PIECES = "tree bigint, node bigint, matrix binary"
# ``feature`` is -1 for leaves. ``bin`` is the highest bin routed to the left child.
_NODE = np.dtype(
    [("node", np.int64), ("feature", np.int32), ("bin", np.int32), ("tally", np.int64)]
)


def _splitmix64(salt: np.ndarray | int, values: np.ndarray) -> np.ndarray:
    """Return the salted SplitMix64 hash of each value."""
    state = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + salt
    state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> 31


def _unpack_class_counts(packed_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return packed_counts & 0xFFFFFFFF, packed_counts >> 32


def _run_ends(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.append(sorted_values[1:] != sorted_values[:-1], len(sorted_values) > 0)
    )


def assemble_tree(fragments: pa.Table) -> tuple[int, np.ndarray]:
    """Merge one tree's fragments and return the tree ID and its nodes in breadth-first order."""
    nodes = np.frombuffer(b"".join(fragments["matrix"].to_pylist()), _NODE)
    return fragments["tree"][0].as_py(), nodes.take(
        np.argsort(nodes["node"], kind="stable")
    )


def class_weights(
    nodes: np.ndarray, weights: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weighted retained and churned counts for each node."""
    retained, churned = _unpack_class_counts(nodes["tally"])
    return retained * weights[0], churned * weights[1]


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows packed into ``blocks``. A value's bin is the count of its feature's thresholds below it."""

    blocks: DataFrame
    thresholds: np.ndarray
    weights: Mapping[int, float]

    @classmethod
    def of(cls, vectors_df: DataFrame, n_features: int, bins: int) -> "BinnedRows":
        """Bin a materialized DataFrame of ``label``, ``weight`` and ``features``. Row IDs depend on row position."""
        values = vector_to_array(col("features")).alias("values")
        df = vectors_df.select(
            monotonically_increasing_id().alias("id"),
            col("label").cast("int"),
            "weight",
            values,
        )
        thresholds = np.full((n_features, bins), np.inf)
        for feature, feature_thresholds in _quantile_thresholds(df, bins).collect():
            thresholds[feature, : len(feature_thresholds)] = feature_thresholds

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = (
                    batch["values"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(batch), n_features)
                    .T
                )
                binned = [
                    *map(np.searchsorted, thresholds, columns),
                    batch["label"].to_numpy() << COPY_BITS,
                ]
                packed = np.column_stack(binned).astype(_bin_dtype(thresholds))
                yield pa.record_batch(
                    {
                        "ids": [batch["id"].to_numpy().tobytes()],
                        "rows": [packed.tobytes()],
                    }
                )

        weights = dict(df.select("label", "weight").distinct().collect())
        return cls(
            checkpointed(df.mapInArrow(pack_batches, "ids binary, rows binary")),
            thresholds,
            weights,
        )


def _bin_dtype(thresholds: np.ndarray) -> np.dtype:
    return np.min_scalar_type(thresholds.shape[1] - 1)


def _quantile_thresholds(rows: DataFrame, bins: int) -> DataFrame:
    """Return midpoints between each feature's adjacent values: all if they fit in ``bins``, else those at quantiles."""
    counts_df = (
        rows.selectExpr("posexplode(values) AS (feature, value)")
        .groupBy("feature", "value")
        .count()
    )
    ranked_df = counts_df.selectExpr(
        "*",
        "lead(value) OVER (PARTITION BY feature ORDER BY value) AS above",
        "sum(count) OVER (PARTITION BY feature ORDER BY value) AS reached",
        "sum(count) OVER (PARTITION BY feature) AS total",
        "count(*) OVER (PARTITION BY feature) AS n_values",
    )
    at_quantile = f"reached * {bins} div total > (reached - count) * {bins} div total"
    midpoint = "if(value / 2 + above / 2 < above, value / 2 + above / 2, value)"
    boundaries_df = ranked_df.filter(
        f"above IS NOT NULL AND (n_values <= {bins} OR {at_quantile})"
    )
    return boundaries_df.groupBy("feature").agg(
        expr(f"sort_array(collect_list({midpoint}))")
    )


@dataclass(frozen=True)
class _TreeGrower:
    """Executor-side training logic. ``splits`` maps (tree, node) to the (feature, bin) of each split found so far.

    The root is node 1, and node n has children 2n and 2n + 1. A histogram cell is one bin of one of a node's candidate
    features. Large leaves appear in ``splits`` with a feature of None, and their rows are dropped from later passes.
    """

    thresholds: np.ndarray
    weights: Mapping[int, float]
    max_depth: int
    min_leaf: int
    seed: int
    trees: Sequence[int]
    splits: Mapping[tuple[int, int], tuple[int, int]]
    depth: int = 0

    def count_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's partial histograms for the nodes at ``depth``."""
        for tree, node, rows in self._placed(batches):
            if node >> self.depth:
                cells, counts = self._tallies(
                    rows,
                    np.zeros(len(rows), np.intp),
                    self._tried(tree, np.array([node])),
                )
                yield self._piece(tree, node, np.column_stack([cells, counts]))

    def split_node(self, fragments: pa.Table) -> pa.Table:
        """Merge a node's partial histograms and return its best split.

        ``draws`` is the node's bootstrap sample count, and ``larger`` is that of its larger child.
        """
        tree, nodes, histogram = self._joined(fragments, np.int64, 2)
        histogram = histogram[np.argsort(histogram[:, 0])]
        is_first_feature = histogram[:, 0] < self.thresholds.shape[1]
        ends = _run_ends(histogram[:, 0])
        total = histogram[is_first_feature, 1].sum(keepdims=True)
        counts = np.diff(np.cumsum(histogram[:, 1])[ends], prepend=0)
        feature, split_bin, left = self._best_splits(
            histogram[ends, 0], counts, total, self._tried(tree, nodes)
        )
        feature[nodes >> self.max_depth > 0] = -1
        larger_size = np.maximum(
            sum(_unpack_class_counts(left)), sum(_unpack_class_counts(total - left))
        )
        stats = {
            "feature": feature,
            "bin": split_bin,
            "draws": sum(_unpack_class_counts(total)),
            "larger": larger_size,
        }
        return pa.table(
            {**self._grown(tree, nodes, feature, split_bin, total).to_pydict(), **stats}
        )

    def deal_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (self._piece(*assignment) for assignment in self._placed(batches))

    def grow_subtree(self, fragments: pa.Table) -> pa.Table:
        """Grow the subtree rooted at a node, one level at a time."""
        tree, nodes, rows = self._joined(
            fragments, _bin_dtype(self.thresholds), len(self.thresholds) + 1
        )
        node_idx = np.zeros(len(rows), np.intp)
        totals = _TALLY_OF_MARK[rows[:, -1]].sum(keepdims=True)
        levels = []
        while len(nodes):
            retained, churned = _unpack_class_counts(totals)
            can_split = (
                (retained > 0)
                & (churned > 0)
                & (retained + churned >= 2 * self.min_leaf)
            )
            can_split &= nodes >> self.max_depth == 0
            # Rows whose node had no valid split have a node index of -2 or -1.
            active_idx = np.flatnonzero(np.append(can_split, [False, False])[node_idx])
            rows = rows.take(active_idx, axis=0)
            node_idx = (np.cumsum(can_split) - 1).take(node_idx.take(active_idx))
            levels.append(
                level := np.stack(
                    [nodes, np.full_like(nodes, -1), np.zeros_like(nodes), totals]
                )
            )
            nodes = nodes[can_split]
            totals = totals[can_split]
            subsets = self._tried(tree, nodes)
            feature, split_bin, left = self._best_splits(
                *self._tallies(rows, node_idx, subsets), totals, subsets
            )
            level[1:3, can_split] = feature, split_bin
            is_split = feature >= 0
            is_right = rows.take(
                np.arange(0, rows.size, rows.shape[1]) + feature.take(node_idx)
            ) > split_bin.take(node_idx)
            node_idx = (
                np.where(is_split, 2 * np.cumsum(is_split) - 2, -2).take(node_idx)
                + is_right
            )
            nodes = np.column_stack([2 * nodes, 2 * nodes + 1])[is_split].ravel()
            totals = np.column_stack([left, totals - left])[is_split].ravel()
        return self._grown(tree, *np.hstack(levels))

    def _salt(self, tree: int, stream_id: int) -> np.ndarray:
        return _splitmix64(self.seed % 2**64, np.array([2 * tree + stream_id]))

    def _tried(self, tree: int, nodes: np.ndarray) -> np.ndarray:
        """Sample a subset of candidate features for each node."""
        n_features = len(self.thresholds)
        hashes = _splitmix64(
            _splitmix64(self._salt(tree, 1), nodes)[:, None], np.arange(n_features)
        )
        return np.argsort(hashes, axis=1)[:, : math.ceil(math.sqrt(n_features))]

    def _placed(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Bootstrap each block for each tree, route the sample through ``splits`` and yield (tree, node, rows)."""
        for block in (block for batch in batches for block in batch.to_pylist()):
            ids = np.frombuffer(block["ids"], np.int64)
            binned = np.frombuffer(block["rows"], _bin_dtype(self.thresholds)).reshape(
                len(ids), -1
            )
            for tree in self.trees:
                counts = np.searchsorted(
                    _POISSON_EDGES, _splitmix64(self._salt(tree, 0), ids) >> 32
                ).astype(binned.dtype)
                sample = binned.compress(counts, axis=0)
                sample[:, -1] |= counts.compress(counts)
                stack = [(1, sample)]
                while stack:
                    node, rows = stack.pop()
                    feature, split_bin = self.splits.get((tree, node), (None, None))
                    if feature is not None:
                        is_right = rows[:, feature] > split_bin
                        stack += [
                            (2 * node + side, rows.compress(is_right == side, axis=0))
                            for side in (0, 1)
                        ]
                    elif len(rows) and (tree, node) not in self.splits:
                        yield tree, node, rows

    def _tallies(
        self, rows: np.ndarray, node_idx: np.ndarray, subsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty histogram cells in ascending order and their packed class counts.

        ``subsets`` holds each node's candidate features, and ``node_idx`` is each row's index into it.
        """
        widths = (np.isfinite(self.thresholds).sum(axis=1) + 1).take(subsets.ravel())
        if widths.sum() > CELLS_PER_VALUE * len(rows) * subsets.shape[1]:
            return self._sorted_tallies(rows, node_idx, subsets)
        offsets = np.cumsum(widths) - widths
        hist = np.zeros(widths.sum(), np.int64)
        row_starts = np.arange(0, rows.size, rows.shape[1])
        row_counts = _TALLY_OF_MARK.take(rows[:, -1])
        for features, offset in zip(
            subsets.T, offsets.reshape(subsets.shape).T, strict=True
        ):
            np.add.at(
                hist,
                offset.take(node_idx) + rows.take(row_starts + features.take(node_idx)),
                row_counts,
            )
        cells = np.flatnonzero(hist != 0)
        n_cells = np.diff(np.searchsorted(cells, offsets), append=len(cells))
        return cells + np.repeat(
            np.arange(subsets.size) * self.thresholds.shape[1] - offsets, n_cells
        ), hist.take(cells)

    def _sorted_tallies(
        self, rows: np.ndarray, node_idx: np.ndarray, subsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bins = self.thresholds.shape[1]
        row_starts = np.arange(0, rows.size, rows.shape[1])
        key_dtype = np.promote_types(
            np.uint32, np.min_scalar_type(subsets.size * bins << _MARK_BITS)
        )
        keys = np.array(
            [rows.take(row_starts + features.take(node_idx)) for features in subsets.T],
            key_dtype,
        )
        keys += np.arange(0, subsets.shape[1] * bins, bins, dtype=key_dtype)[:, None]
        keys <<= _MARK_BITS
        keys += (
            node_idx.astype(key_dtype) * (subsets.shape[1] * bins << _MARK_BITS)
            + rows[:, -1]
        )
        keys = np.sort(keys, axis=None)
        ends = _run_ends(cells := keys >> _MARK_BITS)
        cumulative_counts = np.cumsum(_TALLY_OF_MARK.take(keys & 2**_MARK_BITS - 1))
        return cells.take(ends).astype(np.int64), np.diff(
            cumulative_counts.take(ends), prepend=0
        )

    def _best_splits(
        self,
        cells: np.ndarray,
        counts: np.ndarray,
        totals: np.ndarray,
        subsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's best feature (-1 if no split has positive gain), split bin and packed left counts."""
        bins = self.thresholds.shape[1]
        subset_size = subsets.shape[1]
        candidate_idx = cells // bins
        ends = _run_ends(candidate_idx)
        # A candidate feature's cells sum to the node total, so subtracting it from the last one resets the running sum.
        increments = counts.copy()
        increments[ends] -= totals[candidate_idx[ends] // subset_size]
        left_counts = np.cumsum(increments)
        split_idx = np.flatnonzero(left_counts)
        left_counts = left_counts[split_idx]
        node_idx = candidate_idx[split_idx] // subset_size
        (a, b), (c, d) = _unpack_class_counts(left_counts), _unpack_class_counts(
            totals[node_idx] - left_counts
        )
        weight_0 = self.weights[0]
        weight_1 = self.weights[1]
        # Within a node, this is proportional to the decrease in weighted Gini impurity.
        gains = (a * d - b * c).astype(float) ** 2 / (
            (a * weight_0 + b * weight_1) * (c * weight_0 + d * weight_1)
        )
        gains *= np.minimum(a + b, c + d) >= self.min_leaf
        max_gains = np.zeros(len(totals))
        np.maximum.at(max_gains, node_idx, gains)
        best = np.flatnonzero((gains == max_gains[node_idx]) & (gains > 0))
        best = best[_run_ends(node_idx[best])]
        feature, split_bin, left = np.full((3, len(totals)), [[-1], [0], [0]])
        feature[node_idx[best]] = subsets.ravel()[candidate_idx[split_idx[best]]]
        split_bin[node_idx[best]], left[node_idx[best]] = (
            cells[split_idx[best]] % bins,
            left_counts[best],
        )
        return feature, split_bin, left

    def _grown(self, tree: int, nodes: np.ndarray, *fields: np.ndarray) -> pa.Table:
        return pa.table(
            self._piece(tree, int(nodes[0]), np.rec.fromarrays([nodes, *fields], _NODE))
        )

    @staticmethod
    def _piece(tree: int, node: int, matrix: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"tree": [tree], "node": [node], "matrix": [matrix.tobytes()]}
        )

    @staticmethod
    def _joined(
        fragments: pa.Table, kind: np.dtype, width: int
    ) -> tuple[int, np.ndarray, np.ndarray]:
        matrix = np.frombuffer(b"".join(fragments["matrix"].to_pylist()), kind).reshape(
            -1, width
        )
        return fragments["tree"][0].as_py(), fragments["node"][:1].to_numpy(), matrix


def grow_deep_trees(
    rows: BinnedRows, trees: Sequence[int], max_depth: int, min_leaf: int, seed: int
) -> DataFrame:
    """Train the trees and return one row per fragment: a ``matrix`` of ``n_nodes`` nodes rooted at ``node``."""
    grower = _TreeGrower(
        rows.thresholds, rows.weights, max_depth, min_leaf, seed, trees, {}
    )
    spark = rows.blocks.sparkSession
    cores = spark.sparkContext.defaultParallelism

    def map_reduce(
        map_fn: Callable, reduce_fn: Callable, schema: str, n_partitions: int
    ) -> DataFrame:
        fragments_df = rows.blocks.mapInArrow(lambda batches: map_fn(batches), _PIECES)
        groups = fragments_df.repartition(n_partitions, "tree", "node").groupBy(
            "tree", "node"
        )
        return groups.applyInArrow(lambda group: reduce_fn(group), schema)

    splitter, upper_nodes, n_pending = grower, [], len(trees)
    split_schema = f"{_PIECES}, feature bigint, bin bigint, draws bigint, larger bigint"
    while splitter.trees:
        level_df = map_reduce(
            splitter.count_cells,
            splitter.split_node,
            split_schema,
            math.ceil(n_pending / TREES_PER_TASK),
        )
        level = (
            level_df.filter(f"draws > {SUBTREE_ROWS}")
            .withColumn("feature", expr("nullif(feature, -1)"))
            .collect()
        )
        upper_nodes += level
        splits = {(row.tree, row.node): (row.feature, row.bin) for row in upper_nodes}
        pending_trees = [
            row.tree
            for row in level
            if row.feature is not None and row.larger > SUBTREE_ROWS
        ]
        splitter = replace(
            splitter,
            trees=sorted(set(pending_trees)),
            splits=splits,
            depth=splitter.depth + 1,
        )
        n_pending = len(pending_trees)

    grower = replace(grower, splits=splitter.splits)
    subtrees_df = map_reduce(
        grower.deal_rows,
        grower.grow_subtree,
        _PIECES,
        max(cores, math.ceil(len(trees) / TREES_PER_TASK)),
    )
    fragments_df = subtrees_df.union(
        create_small_df(spark, [row[:3] for row in upper_nodes], _PIECES).coalesce(1)
    )
    return fragments_df.withColumn(
        "n_nodes", expr(f"length(matrix) div {_NODE.itemsize}")
    )

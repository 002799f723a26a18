"""Random forest stored as a node table. The churn probability is the mean churn share of the leaves a row reaches.

Small forests are compiled into a column expression. Larger ones are broadcast as arrays and applied to Arrow
batches, split into chunks so that no broadcast exceeds ``PART_NODES`` nodes.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_xor,
    bool_or,
    col,
    count,
    count_distinct,
    expr,
    get,
    isnull,
    lit,
    when,
    xxhash64,
    zip_with,
)

from holdfast.errors import EmptyModelError, TooManyRowsError
from holdfast.functions.features import MODEL_FEATURES, is_complete
from holdfast.functions.sql_text import literals, quoted, sum_of
from holdfast.models.trees import Trees, gain_shares, share_sums
from holdfast.operators.reshape import with_pushdown_barrier
from holdfast.runtime import checkpointed, collect_at_most
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table

EXPRESSION_NODES = 2_000
EXPRESSION_DEPTH = 16
PART_NODES = 4_000_000
MAX_TREES = 100_000
# Executors hold all chunks at once. This limit exceeds the node count of 300 fully grown trees on 100,000 rows.
MAX_NODES = 64_000_000
TABLE = "saved_forest_nodes"

Kernel = Callable[[Trees, np.ndarray], np.ndarray]

_LINKED_TREE_SCHEMA = """
    tree_name string, names array<string>, roots array<bigint>, feature array<int>, threshold array<double>,
    children array<int>, weight array<double>, share array<double>
"""
# Ensures the driver holds only one forest's arrays at a time when forests are applied concurrently.
BROADCAST_LOCK = threading.Lock()


def _link_tree(nodes: pa.Table) -> pa.Table:
    names, *arrays = Trees.from_nodes(nodes)
    flat_arrays = [pa.array(names, pa.string()), *(array.ravel() for array in arrays)]
    list_arrays = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in flat_arrays
    ]
    return pa.table(
        [nodes["tree_name"][:1], *list_arrays], ["tree_name", *Trees._fields]
    )


def _collect_linked_trees(nodes: DataFrame) -> Trees:
    """Collect the trees in name order. Nodes are linked on the executors, so node paths never reach the driver."""
    table = (
        nodes.groupBy("tree_name")
        .applyInArrow(_link_tree, _LINKED_TREE_SCHEMA)
        .toArrow()
    )
    trees = []
    for row in pc.sort_indices(table["tree_name"]).to_pylist():
        tree = Trees(
            table["names"][row].as_py(),
            *(table[name][row].values.to_numpy() for name in Trees._fields[1:]),
        )
        trees.append(tree._replace(children=tree.children.reshape(-1, 2)))
    return Trees.joined(trees)


@dataclass(frozen=True)
class ForestModel:
    """Random forest backed by a node table. Split features not in ``features``, such as retired ones, default to 0."""

    nodes: DataFrame
    features: Sequence[str] = MODEL_FEATURES
    expression_nodes: int = EXPRESSION_NODES
    part_nodes: int = PART_NODES

    kind = "forest"

    @classmethod
    def from_table(
        cls, nodes_df: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> "ForestModel":
        """Load a node table, ignoring rows with NaN or infinite values."""
        is_valid = is_complete(["node_weight", "churn_share"]) & (
            isnull("threshold") | is_complete(["threshold"])
        )
        model = cls(
            nodes_df.filter(is_valid & col("node_path").rlike(r"\AT[LR]*\z")), features
        )
        if not model.tree_count:
            raise EmptyModelError("the forest has no usable root")
        return model

    @classmethod
    def load(
        cls, folder: Folder, features: Sequence[str] = MODEL_FEATURES
    ) -> "ForestModel":
        return cls.from_table(read_table(folder.spark, folder.path, TABLE), features)

    def save(self, folder: Folder) -> None:
        folder.write_table(f"{TABLE}.parquet", self.nodes)

    def digest(self) -> int:
        """Return a hash of the node table that identifies this forest."""
        return self.nodes.agg(bit_xor(xxhash64(*self.nodes.columns))).first()[0]

    def score(self, df: DataFrame) -> DataFrame:
        """Add the churn ``probability`` column, which is null unless every feature is finite."""
        trees = self._whole_if_small
        if trees and all(
            len(list(trees.split_levels(root))) <= EXPRESSION_DEPTH
            for root in trees.roots
        ):
            scored_df = df.withColumn("probability", self._expression(trees))
        else:
            mean = when(is_complete(self.features), get("sums", 0) / self.tree_count)
            scored_df = (
                self.sum_over_trees(df, share_sums)
                .withColumn("probability", mean)
                .drop("sums")
            )
        return with_pushdown_barrier(scored_df, ["probability"])

    def sum_over_trees(self, df: DataFrame, kernel: Kernel) -> DataFrame:
        """Add a ``sums`` array column with each row's ``kernel`` output summed over all trees, in a single pass."""
        with BROADCAST_LOCK:
            partial_sums = [self._apply(kernel, trees) for trees in self.parts()]
        return df.withColumn(
            "sums", reduce(partial(zip_with, f=lambda acc, x: acc + x), partial_sums)
        )

    def parts(self) -> Iterator[Trees]:
        """Yield the trees in name order, in chunks of at most ``part_nodes`` nodes."""
        if self._whole_if_small:
            yield self._whole_if_small
            return
        names, sizes = zip(*self._tree_sizes, strict=True)
        end_offsets, start = np.cumsum(sizes), 0
        while start < len(names):
            max_offset = end_offsets[start] - sizes[start] + self.part_nodes
            stop = int(np.searchsorted(end_offsets, max_offset, side="right"))
            chunk_df = self.nodes.filter(
                f"tree_name IN ({literals(names[start:stop])})"
            )
            yield _collect_linked_trees(chunk_df)
            start = stop

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each feature's normalized Gini importance, averaged over trees with a nonzero impurity decrease."""
        shares_df = checkpointed(
            self.nodes.groupBy("tree_name").applyInArrow(
                gain_shares, "tree_name string, feature string, share double"
            )
        )
        n_trees = shares_df.agg(count_distinct("tree_name")).scalar()
        totals_df = shares_df.groupBy("feature").agg(F.sum("share").alias("total"))
        return totals_df.select("feature", (col("total") / n_trees).alias("importance"))

    @cached_property
    def tree_count(self) -> int:
        return len(
            self._whole_if_small.roots if self._whole_if_small else self._tree_sizes
        )

    @cached_property
    def _whole_if_small(self) -> Trees | None:
        nodes = self.nodes.limit(self.expression_nodes + 1).toArrow()
        return (
            Trees.from_nodes(nodes) if 0 < len(nodes) <= self.expression_nodes else None
        )

    @cached_property
    def _tree_sizes(self) -> list[tuple[str, int]]:
        sizes_df = self.nodes.groupBy("tree_name").agg(
            count("*"), bool_or(col("node_path") == "T").alias("rooted")
        )
        tree_sizes = sorted(
            collect_at_most(
                sizes_df.filter("rooted").drop("rooted"), MAX_TREES, "trees"
            )
        )
        if any(size > self.part_nodes for _, size in tree_sizes):
            raise TooManyRowsError(f"more than {self.part_nodes} nodes in one tree")
        if sum(size for _, size in tree_sizes) > MAX_NODES:
            raise TooManyRowsError(f"more than {MAX_NODES} nodes in one forest")
        return tree_sizes

    def _expression(self, trees: Trees) -> Column:
        def to_sql(node: int) -> str:
            if trees.feature[node] < 0:
                return f"{float(trees.share[node])!r}D"
            name = trees.names[trees.feature[node]]
            value = quoted(name) if name in self.features else "0D"
            left, right = map(to_sql, trees.children[node])
            return f"if({value} <= {float(trees.threshold[node])!r}D, {left}, {right})"

        # Whole-stage codegen would put all trees in one method, too large for the JVM to compile.
        # A higher-order function disables it for this projection, so Spark generates smaller methods.
        # Higher-order functions are interpreted, so this one only produces the null for incomplete rows.
        null_score = aggregate(
            F.array(lit(0.0)), lit(None).cast("double"), lambda acc, _: acc
        )
        mean = expr(sum_of(list(map(to_sql, trees.roots)))) / len(trees.roots)
        return when(is_complete(self.features), mean).otherwise(null_score)

    def _apply(self, kernel: Kernel, trees: Trees) -> Column:
        broadcast_trees = self.nodes.sparkSession.sparkContext.broadcast(tuple(trees))
        input_cols = [col(name).cast("double") for name in self.features] + [lit(0.0)]
        feature_idx = [
            self.features.index(name) if name in self.features else -1
            for name in trees.names
        ]
        n_cols = len(input_cols)

        @arrow_udf("array<double>")
        def apply_trees(rows: pa.Array) -> pa.Array:
            values = (
                rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), n_cols)
            )
            sums = kernel(Trees(*broadcast_trees.value), values[:, feature_idx])
            return pa.ListArray.from_arrays(
                np.arange(len(rows) + 1, dtype=np.int32) * len(sums), sums.T.ravel()
            )

        return apply_trees(F.array(*input_cols))

"""The four model families and their hyperparameters. MLlib does the fitting, except for very large or nested forests.

Logistic regression trains on all training rows. Tree size grows with the row count, and every scoring task holds all
trees, so the tree families train on at most ``max_train_rows``, a stratified sample by seeded hash.
Scoring and evaluation always cover every row.
"""

import math
import threading
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction
from functools import cached_property, partial, reduce

import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, col

from holdfast.errors import MissingClassError
from holdfast.functions.features import MODEL_FEATURES
from holdfast.functions.sql_text import literals, quoted, ratio_or_zero
from holdfast.models.boosted import BoostedModel
from holdfast.models.deep_trees import BinnedRows, grow_deep_trees
from holdfast.models.forest import ForestModel
from holdfast.models.grown_trees import GrownTrees, Shape
from holdfast.models.linear import INTERCEPT, LinearModel, Term
from holdfast.operators.sampling import (
    balanced_weights,
    boosting_weights,
    class_counts,
    class_weight_column,
    stratified_sample,
)
from holdfast.operators.scaling import Scaler, feature_vector
from holdfast.runtime import checkpointed, run_concurrently
from holdfast.schema import CLASS_NAMES, LABEL, SEED, ddl
from holdfast.sources.folder import Folder

# The maximum tree depth that MLlib supports.
UNLIMITED_DEPTH = 30
# Every task reports statistics for every active node, so trees train faster on fewer, larger partitions. Up to
# MANY_TASKS tasks get MIN_ROWS_PER_TASK rows each; more are added once those hold MAX_ROWS_PER_TASK.
MIN_ROWS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 2_000_000
MANY_TASKS = 256
MAX_TRAIN_ROWS = 100_000
SPLIT_CANDIDATES = 256
# Sorting by more features than this would barely change the row order within a partition.
SORTING_FEATURES = 24
# MLlib forests are trained in groups of this many trees, each with its own seed and checkpointed when done.
GROUP_TREES = 50
FITS_AT_ONCE = 8
# MLlib's runtime and memory scale with the node count, so it only trains forests with at most this many leaves per tree.
MLLIB_LEAVES = 10_000

_RUNNING_FITS = threading.BoundedSemaphore(FITS_AT_ONCE)
# The subset of MLlib's saved forest schema that is read back.
_MLLIB_LINKS = ("id", "leftChild", "rightChild")
_MLLIB_NODES = """
    treeID int,
    nodeData struct<
        id int, impurityStats array<double>, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>>
    >
"""

# Maps per-class row counts to class weights.
ClassWeightFn = Callable[[Mapping[int, int]], Mapping[int, float]]


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with finite ``features`` and a unique ``key``. The rows are scanned multiple times.

    ``counted`` optionally supplies precomputed class counts. Setting ``largest_forest``, a tree count and a depth,
    enables nested forests: those that differ only in these two parameters are truncated from one of that shape.
    """

    rows: DataFrame
    key: str = "row_no"
    features: Sequence[str] = MODEL_FEATURES
    counted: Mapping[int, int] | None = None
    largest_forest: Shape | None = None
    _made: dict[tuple, object] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )
    _making: dict[tuple, object] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @cached_property
    def class_counts(self) -> dict[int, int]:
        counts = dict(self.counted or class_counts(self.rows))
        if missing := [
            name for label, name in CLASS_NAMES.items() if not counts.get(label)
        ]:
            raise MissingClassError(
                f"cannot train without usable records of class {' and '.join(missing)}"
            )
        return counts

    @property
    def size(self) -> int:
        return sum(self.class_counts.values())

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.rows, self.features)

    @property
    def tasks(self) -> int:
        min_tasks = math.ceil(self.size / MAX_ROWS_PER_TASK)
        return max(min_tasks, min(MANY_TASKS, math.ceil(self.size / MIN_ROWS_PER_TASK)))

    def at_most(self, rows: int, seed: int) -> "TrainingSet":
        """Return a stratified sample capped at ``rows`` rows, keeping at least one row per class."""
        if self.size <= rows:
            return self
        sample_df = stratified_sample(
            self.rows, self.key, Fraction(rows, self.size), seed
        )
        return TrainingSet(
            checkpointed(sample_df.repartition(self.key)), self.key, self.features
        )

    def standardized_vectors(self, weights: Mapping[int, float]) -> DataFrame:
        return self._vectors(
            self.scaler.transform(self.rows.coalesce(self.tasks)), weights
        )

    def once[T](self, key: tuple, compute: Callable[[], T]) -> T:
        """Return the memoized result of ``compute``, which runs once per ``key`` even across concurrent fits."""
        with self._making.setdefault(key, threading.Lock()):
            if key not in self._made:
                self._made[key] = compute()
            return self._made[key]

    def tree_vectors(self, rows: int, seed: int, weight_fn: ClassWeightFn) -> DataFrame:
        """Return unscaled feature vectors for a sample of at most ``rows`` rows, cached across fits."""

        def build_vectors() -> DataFrame:
            sample = self.once(
                ("sample", rows, seed), partial(self.at_most, rows, seed)
            )
            return sample._stored_vectors(weight_fn(sample.class_counts))

        return self.once(("vectors", rows, seed, weight_fn), build_vectors)

    def binned_rows(self, rows: int, seed: int, bins: int) -> BinnedRows:
        """Discretize the class-balanced ``tree_vectors`` into bins."""
        vectors_df = self.tree_vectors(rows, seed, balanced_weights)
        return self.once(
            ("bins", rows, seed, bins),
            partial(BinnedRows.of, vectors_df, len(self.features), bins),
        )

    def _stored_vectors(self, weights: Mapping[int, float]) -> DataFrame:
        """Repartition, sort and checkpoint the vectors so that sampling is independent of the cluster and input order.

        Rows are sorted by the lowest-cardinality features first. Adjacent rows then tend to reach the same nodes,
        whose statistics stay in the CPU cache.
        """
        cardinalities = self.rows.agg(
            *[approx_count_distinct(quoted(name), rsd=0.2) for name in self.features]
        ).first()
        sort_cols = [
            quoted(name)
            for _, name in sorted(zip(cardinalities, self.features, strict=True))
        ]
        partitioned_df = self.rows.repartition(self.tasks, self.key)
        partitioned_df = partitioned_df.sortWithinPartitions(
            *sort_cols[:SORTING_FEATURES], self.key
        )
        return checkpointed(self._vectors(partitioned_df, weights))

    def _vectors(self, rows: DataFrame, weights: Mapping[int, float]) -> DataFrame:
        """Build MLlib's input columns. The label metadata avoids a scan to infer the number of classes."""
        return rows.select(
            col(LABEL)
            .cast("double")
            .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}),
            class_weight_column(weights).alias("weight"),
            feature_vector(self.features).alias("features"),
        )


@dataclass(frozen=True)
class Logistic:
    """Minimizes the class-balanced log loss plus ``penalty`` / 2 times the squared standardized coefficients."""

    penalty: float = 1.0
    max_iterations: int = 1000

    name = "logistic_regression"

    def fit(self, data: TrainingSet) -> LinearModel:
        # MLlib averages the loss over the weights, which sum to the row count.
        estimator = LogisticRegression(
            weightCol="weight",
            maxIter=self.max_iterations,
            regParam=self.penalty / data.size,
            standardization=False,
        )
        model = estimator.fit(
            data.standardized_vectors(balanced_weights(data.class_counts))
        )
        terms = [
            Term(name, data.scaler.centers[name], data.scaler.spreads[name], weight)
            for name, weight in zip(
                data.features, model.coefficients.toArray().tolist(), strict=True
            )
        ]
        return LinearModel(
            sorted([Term(INTERCEPT, 0.0, 1.0, model.intercept), *terms]), data.features
        )


@dataclass(frozen=True)
class Tree:
    """A class-balanced decision tree that considers all features. Splits are chosen among ``bins`` quantiles."""

    max_depth: int = UNLIMITED_DEPTH
    min_leaf: int = 1
    bins: int = SPLIT_CANDIDATES
    seed: int = SEED
    max_train_rows: int = MAX_TRAIN_ROWS

    name = "decision_tree"

    def fit(self, data: TrainingSet) -> ForestModel:
        return _fit_mllib_forest(
            data, self, trees=1, bootstrap=False, featureSubsetStrategy="all"
        )


@dataclass(frozen=True)
class Forest:
    """A class-balanced random forest with bootstrap sampling and sqrt(number of features) candidates per split."""

    trees: int = 200
    max_depth: int = UNLIMITED_DEPTH
    min_leaf: int = 1
    bins: int = SPLIT_CANDIDATES
    seed: int = SEED
    max_train_rows: int = MAX_TRAIN_ROWS

    name = "random_forest"

    def fit(self, data: TrainingSet) -> ForestModel:
        if self._is_in_range() and (
            data.largest_forest
            or self._has_large_trees(min(data.size, self.max_train_rows))
        ):
            return _fit_deep_forest(data, self)
        return _fit_mllib_forest(
            data, self, self.trees, bootstrap=True, featureSubsetStrategy="sqrt"
        )

    def _is_in_range(self) -> bool:
        """Return whether the hyperparameters are valid. Invalid ones are passed to MLlib, which rejects them."""
        return (
            min(self.trees, self.min_leaf, self.bins - 1) > 0
            and 0 <= self.max_depth <= UNLIMITED_DEPTH
        )

    def _has_large_trees(self, rows: int) -> bool:
        return min(rows // self.min_leaf, 2**self.max_depth) > MLLIB_LEAVES

    def enlarged(self, shape: Shape | None) -> "Forest":
        """Return the smallest forest that contains both this forest and one of the given ``shape``."""
        trees, depth = shape or (0, 0)
        return replace(
            self,
            trees=max(self.trees, trees),
            max_depth=max(self.max_depth, min(depth, UNLIMITED_DEPTH)),
        )


@dataclass(frozen=True)
class Boosting:
    """Gradient-boosted trees with log loss. Churners are upweighted to match the total weight of non-churners."""

    iterations: int = 200
    max_depth: int = 6
    learning_rate: float = 0.3
    bins: int = SPLIT_CANDIDATES
    seed: int = SEED
    max_train_rows: int = MAX_TRAIN_ROWS

    name = "boosted_trees"

    def fit(self, data: TrainingSet) -> BoostedModel:
        vectors_df = data.tree_vectors(self.max_train_rows, self.seed, boosting_weights)
        estimator = GBTClassifier(
            weightCol="weight",
            maxIter=self.iterations,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            maxBins=self.bins,
            seed=self.seed,
            checkpointInterval=5,
        )
        return BoostedModel(estimator.fit(vectors_df), data.features)


Learner = Logistic | Tree | Forest | Boosting
Model = LinearModel | ForestModel | BoostedModel

CANDIDATES = (Logistic(), Tree(), Forest(), Boosting())
PRODUCTION_FOREST = Forest(trees=200, max_depth=10, min_leaf=5)


def _fit_mllib_forest(
    data: TrainingSet, shape: Tree | Forest, trees: int, **sampling_params
) -> ForestModel:
    """Fit the trees as MLlib forests of ``GROUP_TREES`` each and union them into one node table."""
    spark = data.rows.sparkSession
    vectors_df = data.tree_vectors(shape.max_train_rows, shape.seed, balanced_weights)

    def fit_group(group: range) -> DataFrame:
        estimator = RandomForestClassifier(
            weightCol="weight",
            numTrees=len(group),
            maxDepth=shape.max_depth,
            minInstancesPerNode=shape.min_leaf,
            maxBins=shape.bins,
            cacheNodeIds=True,
            # MLlib adds the partition index to the seed, so space the group seeds far apart.
            seed=shape.seed + (group.start // GROUP_TREES << 24),
            **sampling_params,
        )
        with Folder.temporary(spark, "trees") as folder:
            path = folder.path_of(f"first_tree={group.start}")
            estimator.fit(vectors_df).save(path)
            nodes_df = (
                spark.read.schema(_MLLIB_NODES)
                .option("basePath", folder.path)
                .parquet(f"{path}/data")
            )
            nodes_by_tree = _flatten_nodes(nodes_df, data.features).groupBy("tree_name")
            return checkpointed(
                nodes_by_tree.applyInArrow(
                    _assign_node_paths, ddl("saved_forest_nodes")
                )
            )

    return ForestModel(_fit_tree_groups(data, shape, trees, fit_group), data.features)


def _fit_deep_forest(data: TrainingSet, forest: Forest) -> ForestModel:
    """Build the forest by truncating persisted trees, which are trained once and shared by all nested forests."""
    largest = forest.enlarged(data.largest_forest)

    def fit_largest_forest() -> GrownTrees:
        binned = data.binned_rows(forest.max_train_rows, forest.seed, forest.bins)
        pieces_df = grow_deep_trees(
            binned,
            range(largest.trees),
            largest.max_depth,
            forest.min_leaf,
            forest.seed,
        )
        persisted_df = Folder.for_output(
            data.rows.sparkSession, None, "trees"
        ).write_table("pieces", pieces_df)
        return GrownTrees(
            persisted_df, binned.thresholds, binned.weights, data.features
        )

    return data.once(("grown", largest), fit_largest_forest).forest(
        forest.trees, forest.max_depth
    )


def _fit_tree_groups(
    data: TrainingSet,
    shape: Tree | Forest,
    trees: int,
    fit_group: Callable[[range], DataFrame],
) -> DataFrame:
    """Run ``fit_group`` concurrently for each group of trees and union the resulting node tables.

    A group is independent of the number of groups, so forests that differ only in tree count share cached groups.
    """
    params = replace(shape, trees=0) if isinstance(shape, Forest) else shape

    def fit_throttled(group: range) -> DataFrame:
        with _RUNNING_FITS:
            return fit_group(group)

    groups = [
        range(start, min(start + GROUP_TREES, trees))
        for start in range(0, trees, GROUP_TREES)
    ]
    fits = [
        partial(data.once, ("trees", params, group), partial(fit_throttled, group))
        for group in groups
    ]
    return reduce(
        DataFrame.union, run_concurrently(data.rows.sparkSession, fits, FITS_AT_ONCE)
    )


def _flatten_nodes(nodes_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Flatten saved MLlib nodes into this package's columns, still linked by node ID."""
    total_weight = "impurityStats[0] + impurityStats[1]"
    churn_weight = "impurityStats[1]"
    return nodes_df.selectExpr(
        "first_tree + treeID + 1 AS tree_no", "nodeData.*"
    ).selectExpr(
        "'tree_' || lpad(tree_no, 6, '0') AS tree_name",
        *_MLLIB_LINKS,
        f"get(array({literals(features)}), split.featureIndex) AS feature",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        f"{total_weight} AS node_weight",
        f"{ratio_or_zero(churn_weight, total_weight)} AS churn_share",
    )


def _assign_node_paths(tree: pa.Table) -> pa.Table:
    """Replace one tree's node IDs with paths from the root. Parents must have lower IDs than their children."""
    tree = tree.sort_by("id")
    paths = ["T"] * len(tree)
    for node, left, right in zip(
        *[tree[col_name].to_numpy().tolist() for col_name in _MLLIB_LINKS], strict=True
    ):
        if left >= 0:
            paths[left], paths[right] = paths[node] + "L", paths[node] + "R"
    return tree.drop_columns(_MLLIB_LINKS).add_column(1, "node_path", pa.array(paths))

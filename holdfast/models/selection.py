"""Model selection: comparison on a holdout set and cross-validated grid search."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, replace
from functools import cached_property, partial
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, xxhash64

from holdfast.errors import HoldfastError, MissingClassError
from holdfast.functions.features import STANDARD_LEVELS, Levels, feature_names
from holdfast.models.learners import (
    UNLIMITED_DEPTH,
    Boosting,
    Forest,
    Learner,
    Logistic,
    Model,
    TrainingSet,
    Tree,
)
from holdfast.models.store import SavedModel, load_model, save_model
from holdfast.operators.any_table import encoded_names
from holdfast.operators.metrics import (
    binary_metrics,
    metrics_by_model,
    union_cases,
    with_auc_rank,
)
from holdfast.operators.sampling import (
    NUM_FOLDS,
    TEST_FRACTION,
    Holdout,
    draw,
    with_folds,
)
from holdfast.runtime import checkpointed, run_concurrently, short_lived_shuffles
from holdfast.schema import LABEL
from holdfast.sources.folder import Folder

Grid = Mapping[str, Sequence]

# The hyperparameter grid for each model family.
GRIDS = {
    Forest.name: {
        "trees": (100, 200, 300),
        "max_depth": (10, 20, UNLIMITED_DEPTH),
        "min_leaf": (1, 5),
    },
    Tree.name: {"max_depth": (5, 10, 20), "min_leaf": (5, 50)},
    Logistic.name: {"penalty": (0.1, 1.0, 10.0, 100.0)},
    Boosting.name: {"max_depth": (3, 6), "learning_rate": (0.1, 0.3)},
}
# Training a forest keeps one copy of the rows per tree on disk, and a single fit can saturate every core.
MAX_CONCURRENT_FORESTS = 3


@dataclass(frozen=True)
class SplitData:
    """Usable rows, checkpointed once, with their train/test split and feature encoding (see ``SavedModel``)."""

    rows: DataFrame
    holdout: Holdout
    levels: Levels
    numbers: Sequence[str] | None = None

    @classmethod
    def of(
        cls,
        usable_df: DataFrame,
        key: str = "row_no",
        levels: Levels = STANDARD_LEVELS,
        test_fraction: float = TEST_FRACTION,
    ) -> "SplitData":
        df = checkpointed(usable_df)
        return cls(df, Holdout.fit(df, key, test_fraction), levels)

    @cached_property
    def train(self) -> TrainingSet:
        features = (
            encoded_names(self.numbers, self.levels)
            if self.numbers is not None
            else feature_names(self.levels)
        )
        return TrainingSet(
            self.holdout.train(self.rows),
            self.holdout.key,
            features,
            dict(self.holdout.train_sizes),
        )

    @property
    def test(self) -> DataFrame:
        return self.holdout.test(self.rows)

    def within_train(self) -> "SplitData":
        """Split a validation set off the training set to avoid test leakage. Both splits share the checkpointed rows."""
        return replace(
            self,
            rows=self.train.rows,
            holdout=Holdout.fit(self.train.rows, self.holdout.key),
        )

    def fit(self, learner: Learner) -> SavedModel:
        """Fit on the training set and return the model with the metadata needed to rebuild its features and test set."""
        return SavedModel(
            learner.fit(self.train), self.levels, self.holdout, self.numbers
        )

    def fit_and_save(self, learner: Learner, folder: Folder) -> Model:
        """Fit and save a model, then reload it from ``folder`` so that evaluation uses the saved artifact."""
        save_model(folder, self.fit(learner), learner)
        return load_model(folder).model


def evaluate_on_test(models: Mapping[str, Model], test_df: DataFrame) -> DataFrame:
    """Compute metrics per ``model_name`` on the same labelled rows."""
    predictions_df = union_cases(
        {name: model.score(test_df) for name, model in models.items()}, "model_name"
    )
    return metrics_by_model(predictions_df, list(models))


def compare_learners(learners: Sequence[Learner], data: SplitData) -> DataFrame:
    """Fit one learner per family concurrently on the training set and return each one's test metrics and ``auc_rank``."""
    names = [learner.name for learner in learners]
    if len(set(names)) < len(names):
        raise HoldfastError(
            f"each family can be a candidate only once, got {', '.join(names)}"
        )
    models = run_concurrently(
        data.rows.sparkSession,
        [partial(learner.fit, data.train) for learner in learners],
    )
    return with_auc_rank(
        evaluate_on_test(dict(zip(names, models, strict=True)), data.test)
    )


@dataclass(frozen=True)
class Trial:
    """One hyperparameter combination and its ROC-AUC per fold."""

    learner: Learner
    fold_aucs: Sequence[float]

    @property
    def mean_auc(self) -> float:
        return fmean(self.fold_aucs)


def grid_search(
    base: Learner,
    grid: Grid,
    data: TrainingSet,
    cache_folder: Folder,
    folds: int = NUM_FOLDS,
) -> list[Trial]:
    """Cross-validate ``base`` over ``grid`` and return the trials best first, breaking ties by ascending parameters.

    Every combination is evaluated on all rows of every fold. Forests that differ only in tree count and depth are
    truncated from the same trees and scored in one pass. Each result is written to ``cache_folder`` immediately, keyed
    by a data fingerprint, so a restart evaluates only what is missing and changed data never reuses stale results.
    """
    if min(data.class_counts.values()) < folds:
        raise MissingClassError(
            f"{folds} folds need at least {folds} usable records of each class"
        )
    learners = [
        replace(base, **dict(zip(grid, values, strict=True)))
        for values in product(*grid.values())
    ]
    folds_df = with_folds(data.rows, draw(data.key), folds)
    fingerprint = data.rows.agg(
        F.hex(bit_xor(xxhash64(data.key, LABEL, *data.features)))
    ).first()[0]
    results = cache_folder / f"{data.size}-rows-{fingerprint}-{folds}-folds"
    pending_fits = [
        fit
        for fit in product(learners, range(folds))
        if results.read_json(_result_name(*fit)) is None
    ]

    shapes = [
        (learner.trees, learner.max_depth)
        for learner, _ in pending_fits
        if isinstance(learner, Forest)
    ]
    max_shape = tuple(map(max, zip(*shapes, strict=True))) or None
    train_sets = [
        TrainingSet(
            folds_df.filter(col("fold") != fold),
            data.key,
            data.features,
            largest_forest=max_shape,
        )
        for fold in range(folds)
    ]

    def evaluate(learner: Learner, fold: int) -> None:
        predictions_df = learner.fit(train_sets[fold]).score(
            folds_df.filter(col("fold") == fold)
        )
        results.write_json(
            _result_name(learner, fold),
            {"roc_auc": binary_metrics(predictions_df).first().roc_auc},
        )

    def evaluate_nested(forests: Sequence[Forest], fold: int) -> None:
        models = [forest.fit(train_sets[fold]) for forest in forests]
        validation_df = folds_df.filter(col("fold") == fold)
        with models[0].grown.cases(
            validation_df, [model.shape for model in models], "setting"
        ) as predictions_df:
            for row in binary_metrics(predictions_df, ["setting"]).collect():
                results.write_json(
                    _result_name(forests[row.setting], fold), {"roc_auc": row.roc_auc}
                )

    spark = data.rows.sparkSession
    if max_shape:
        forest_groups = defaultdict(list)
        for forest, fold in pending_fits:
            forest_groups[forest.enlarged(max_shape), fold].append(forest)
        evaluations = [
            partial(evaluate_nested, forests, fold)
            for (_, fold), forests in forest_groups.items()
        ]
        with short_lived_shuffles(spark):
            run_concurrently(spark, evaluations, MAX_CONCURRENT_FORESTS)
    else:
        run_concurrently(spark, [partial(evaluate, *fit) for fit in pending_fits])

    trials = [
        Trial(
            learner,
            [
                results.read_json(_result_name(learner, fold))["roc_auc"]
                for fold in range(folds)
            ],
        )
        for learner in learners
    ]
    return sorted(trials, key=lambda trial: (-trial.mean_auc, astuple(trial.learner)))


def _result_name(learner: Learner, fold: int) -> str:
    params = "-".join(f"{name}_{value}" for name, value in asdict(learner).items())
    return f"{learner.name}-{params}-fold_{fold}.json"

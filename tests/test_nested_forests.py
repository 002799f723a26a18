"""Tests for grid searches that derive multiple forests from one set of trees, using synthetic data."""

import pytest
from pyspark.ml.classification import RandomForestClassifier

from holdfast.models import learners
from holdfast.models.forest import ForestModel
from holdfast.models.learners import Forest, TrainingSet
from holdfast.models.selection import grid_search
from holdfast.operators.sampling import draw, with_folds
from holdfast.sources.folder import Folder
from tests.support import pairwise_auc, to_pandas
from tests.test_deep_trees import FEATURES, generate_customers, make_training_set


def test_grid_search_fits_one_forest_per_fold_and_matches_standalone_fits(
    spark, tmp_path, monkeypatch
):
    grow_calls = []
    original_grow = learners.grow_deep_trees

    def record_and_grow(rows, trees, max_depth, *args):
        grow_calls.append((len(trees), max_depth))
        return original_grow(rows, trees, max_depth, *args)

    monkeypatch.setattr(learners, "grow_deep_trees", record_and_grow)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("a forest was grown by itself"),
    )
    training_set = make_training_set(spark, generate_customers(1200, 6))
    param_grid = {"trees": (2, 5), "max_depth": (3, 7, 30)}
    trials = grid_search(
        Forest(), param_grid, training_set, Folder(spark, str(tmp_path)), folds=2
    )
    aucs = {trial.learner: trial.fold_aucs[1] for trial in trials}
    assert grow_calls == [(5, 30)] * 2 and len(set(aucs.values())) == 6

    monkeypatch.setattr(learners, "MLLIB_LEAVES", 0)
    folds_df = with_folds(training_set.rows, draw(training_set.key), 2)
    train_fold = TrainingSet(folds_df.where("fold = 0"), features=FEATURES)
    for forest in (Forest(2, 7), Forest(5, 3)):
        scores = to_pandas(
            ForestModel(forest.fit(train_fold).nodes, FEATURES).score(
                folds_df.where("fold = 1")
            )
        )
        assert aucs[forest] == pytest.approx(
            pairwise_auc(scores.exited, scores.probability)
        )

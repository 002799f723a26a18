"""Tests for model fitting, using exact reference solutions and holdout accuracy."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import desc
from holdfast.functions.features import MODEL_FEATURES
from holdfast.models import learners
from holdfast.models.learners import Forest, TrainingSet
from holdfast.operators.scaling import feature_vector
from holdfast.plans.common_sql import USABLE_RECORDS
from holdfast.plans.features import read_usable_records
from holdfast.runtime import checkpointed
from tests.support import (
    query_duckdb,
    assert_same_rows,
    pairwise_auc,
    to_pandas,
    write_tables,
)

FEATURES = list(MODEL_FEATURES)


def usable(data_dir: str):
    return (
        query_duckdb(data_dir, f"FROM {USABLE_RECORDS} ORDER BY row_no")
        .to_pandas()
        .set_index("row_no")
    )


class ExactLogistic:
    """Reference class-balanced, L2-regularized logistic regression, fitted to convergence with damped Newton steps."""

    def __init__(self, train):
        self.center = train[FEATURES].mean()
        self.spread = train[FEATURES].std(ddof=0).replace(0, 1)
        design = self._design(train)
        labels = train.exited.to_numpy()
        weights = len(labels) / (2 * np.bincount(labels)[labels])
        penalty = np.diag([1.0] * len(FEATURES) + [0.0])
        self.coefficients = np.zeros(len(penalty))
        for _ in range(80):
            probabilities = self.probabilities(train)
            gradient = (
                design.T @ (weights * (probabilities - labels))
                + penalty @ self.coefficients
            )
            hessian = (
                design.T * weights * probabilities * (1 - probabilities)
            ) @ design + penalty
            self.coefficients -= np.linalg.solve(hessian, gradient) / 2

    def probabilities(self, records) -> np.ndarray:
        return (1 + np.tanh(self._design(records) @ self.coefficients / 2)) / 2

    def _design(self, records) -> np.ndarray:
        return np.column_stack(
            [(records[FEATURES] - self.center) / self.spread, np.ones(len(records))]
        )


def validate_scores(scores_df, data_dir: str):
    """Assert that the scores cover all usable records with a 20% holdout, and return them indexed by ``row_no``."""
    scores = to_pandas(scores_df).set_index("row_no").sort_index()
    assert scores.exited.equals(usable(data_dir).exited)
    assert scores.probability.between(0, 1).all()
    assert (scores.prediction == (scores.probability > 0.5)).all()
    assert all(
        (group.split == "test").sum() == round(len(group) / 5)
        for _, group in scores.groupby("exited")
    )
    return scores


def auc_for_split(scores, split: str) -> float:
    return pairwise_auc(
        scores.exited[scores.split == split], scores.probability[scores.split == split]
    )


def test_node_table_scores_match_mllib_forests(spark, odd_dir, monkeypatch):
    mllib_models = []
    original_fit = RandomForestClassifier.fit

    def fit_and_capture(estimator, train_df):
        mllib_models.append(model := original_fit(estimator, train_df))
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", fit_and_capture)
    monkeypatch.setattr(learners, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(learners, "GROUP_TREES", 2)
    df = checkpointed(read_usable_records(spark, odd_dir))
    actual = to_pandas(Forest(trees=5).fit(TrainingSet(df)).score(df)).sort_values(
        "row_no"
    )
    vectors_df = df.orderBy("row_no").select(feature_vector(FEATURES).alias("features"))
    mllib_scores = [
        model.transform(vectors_df).select(vector_to_array("probability")[1]).collect()
        for model in mllib_models
    ]
    assert len(mllib_models) > 1
    expected = np.average(
        mllib_scores, axis=0, weights=[model.getNumTrees for model in mllib_models]
    )
    np.testing.assert_allclose(actual.probability, expected.ravel(), atol=1e-12)


def test_forest_fit_is_independent_of_partitioning_and_row_order(spark, odd_dir):
    df = checkpointed(read_usable_records(spark, odd_dir))
    forest = Forest(trees=2, max_depth=3, max_train_rows=99)
    shuffled_df = checkpointed(df.repartition(3).sortWithinPartitions(desc("balance")))
    assert_same_rows(
        forest.fit(TrainingSet(df)).nodes, forest.fit(TrainingSet(shuffled_df)).nodes
    )

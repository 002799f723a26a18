"""Tests comparing forests of large trees with MLlib and a brute-force split search on synthetic data."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import RandomForestClassifier

from holdfast.models import deep_trees, forest, grown_trees, learners
from holdfast.models.learners import Forest, TrainingSet
from holdfast.runtime import checkpointed
from tests.support import pairwise_auc, to_pandas

FEATURES = ["smooth", "stepped", "flag", "noise", "constant"]


def generate_customers(size: int, seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    columns = [
        rng.normal(size=size),
        rng.integers(9, size=size),
        rng.integers(2, size=size),
        rng.random(size),
        1.0,
    ]
    rows = pd.DataFrame(dict(zip(FEATURES, columns, strict=True)))
    risk = 2 * rows.smooth + rows.stepped % 3 - rows.flag + rng.logistic(size=size)
    return rows.assign(row_no=range(size), exited=(risk > 2).astype(int))


def make_training_set(spark, rows: pd.DataFrame) -> TrainingSet:
    return TrainingSet(checkpointed(spark.createDataFrame(rows)), features=FEATURES)


def test_large_trees_train_without_mllib_and_match_its_auc(spark, monkeypatch):
    train_set = make_training_set(spark, generate_customers(12_000, 0))
    test_df = spark.createDataFrame(generate_customers(2000, 1))
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestClassifier,
            "fit",
            lambda *_: pytest.fail("MLlib was given large trees"),
        )
        custom_model = Forest(trees=12, bins=32).fit(train_set)
    monkeypatch.setattr(learners, "MLLIB_LEAVES", 12_000)
    mllib_model = Forest(trees=12, bins=32).fit(
        TrainingSet(train_set.rows, features=FEATURES)
    )
    scores = [to_pandas(model.score(test_df)) for model in (custom_model, mllib_model)]
    custom_auc, mllib_auc = (
        pairwise_auc(pdf.exited, pdf.probability) for pdf in scores
    )
    assert custom_model.tree_count == 12 and custom_auc == pytest.approx(
        mllib_auc, abs=0.02
    )
    assert custom_model.nodes.count() == pytest.approx(
        mllib_model.nodes.count(), rel=0.2
    )


def test_distributed_and_local_nodes_have_correct_stats_and_optimal_splits(
    spark, monkeypatch, session_setting
):
    monkeypatch.setattr(learners, "MLLIB_LEAVES", 0)
    monkeypatch.setattr(deep_trees, "SUBTREE_ROWS", 300)
    # Disable bootstrapping and feature subsampling: use each row once and evaluate every feature.
    monkeypatch.setattr(deep_trees, "_POISSON_EDGES", np.zeros(1, np.uint64))
    monkeypatch.setattr(
        deep_trees._TreeGrower,
        "_tried",
        lambda _, tree, nodes: np.tile(np.arange(5), (len(nodes), 1)),
    )
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "170")
    rows = generate_customers(600, 2).round(1)
    nodes = to_pandas(
        Forest(trees=1, max_depth=6, min_leaf=4)
        .fit(make_training_set(spark, rows))
        .nodes
    )
    rows["weight"] = len(rows) / (2 * rows.groupby("exited").exited.transform("size"))

    def impurity(samples: pd.DataFrame, left_mask: pd.Series) -> float:
        weights = np.bincount(
            2 * left_mask + samples.exited, samples.weight, 4
        ).reshape(2, 2)
        return (
            sum(weights.prod(axis=1) / weights.sum(axis=1))
            if 4 <= left_mask.sum() <= len(samples) - 4
            else np.inf
        )

    samples_by_node = {"T": rows}
    for node in nodes.sort_values("node_path").itertuples():
        samples = samples_by_node.pop(node.node_path)
        assert node.node_weight == pytest.approx(samples.weight.sum())
        assert node.churn_share == pytest.approx(
            np.average(samples.exited, weights=samples.weight)
        )
        if node.feature:
            left_mask = samples[node.feature] <= node.threshold
            min_impurity = min(
                impurity(samples, samples[name] <= value)
                for name in FEATURES
                for value in samples[name].unique()
            )
            assert min_impurity < np.inf and impurity(
                samples, left_mask
            ) == pytest.approx(min_impurity)
            samples_by_node |= {
                f"{node.node_path}L": samples[left_mask],
                f"{node.node_path}R": samples[~left_mask],
            }
    assert not samples_by_node and nodes.node_path.str.len().max() == 7


def test_fitted_forest_scores_match_node_table_without_reading_it(spark, monkeypatch):
    monkeypatch.setattr(learners, "MLLIB_LEAVES", 0)
    monkeypatch.setattr(grown_trees, "PART_NODES", 900)
    model = Forest(trees=5, max_depth=12, bins=300).fit(
        make_training_set(spark, generate_customers(1500, 4))
    )
    test_df = spark.createDataFrame(
        generate_customers(400, 5).assign(stepped=np.arange(400) % 20 / 2)
    ).replace(9.5, None, "stepped")
    expected_df = forest.ForestModel(model.nodes, FEATURES, expression_nodes=0).score(
        test_df
    )
    expected = dict(expected_df.select("row_no", "probability").collect())
    scores = dict(
        replace(model, nodes=None)
        .score(test_df)
        .select("row_no", "probability")
        .collect()
    )
    assert scores == expected and list(scores.values()).count(None) == 20


def test_forest_is_independent_of_subtree_row_limit(spark, monkeypatch):
    monkeypatch.setattr(learners, "MLLIB_LEAVES", 0)
    forests = []
    for max_rows in (500, 5000):
        monkeypatch.setattr(deep_trees, "SUBTREE_ROWS", max_rows)
        forests.append(
            sorted(
                Forest(trees=3, bins=300)
                .fit(make_training_set(spark, generate_customers(1000, 3)))
                .nodes.collect()
            )
        )
    assert forests[0] == forests[1]
    assert len({node.node_weight for node in forests[0] if node.node_path == "T"}) == 3

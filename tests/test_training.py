"""Tests for model comparison, tuning, evaluation and promotion, using small models and datasets."""

import json

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql.functions import col

from holdfast.errors import MissingClassError
from holdfast.models import learners
from holdfast.models.learners import Forest, TrainingSet, Tree
from holdfast.models.selection import grid_search
from holdfast.plans.end_to_end import churn_end_to_end
from holdfast.plans.features import build_feature_table, read_usable_records
from holdfast.plans.quality import training_readiness_check
from holdfast.runtime import checkpointed
from holdfast.sources.folder import Folder
from tests.odd_data import VALID_CUSTOMER, HEADER, START, csv_line
from tests.support import (
    SimulatedCrash,
    query_duckdb,
    assert_same_rows,
    inject_write_failure,
    to_pandas,
    write_tables,
)

SMALL_TREE = Tree(max_depth=3, min_leaf=5)


def read_saved_learner_settings(model_dir) -> dict:
    return json.loads(max(model_dir.glob("saves/*/model.json")).read_text())["learner"]


def spy_on_fit(monkeypatch, learner_cls) -> list:
    """Patch ``learner_cls.fit`` and return a list that records the learner of each call."""
    fit_calls, original_fit = [], learner_cls.fit

    def record_and_fit(learner, data):
        fit_calls.append(learner)
        return original_fit(learner, data)

    monkeypatch.setattr(learner_cls, "fit", record_and_fit)
    return fit_calls


def test_candidate_score_is_independent_of_grid_size(spark, odd_dir, tmp_path):
    data = TrainingSet(checkpointed(read_usable_records(spark, odd_dir)))
    grids = {"alone": (3,), "among": (3, 6)}
    [single_result], larger_grid_results = (
        grid_search(
            Forest(),
            {"trees": values, "max_depth": values},
            data,
            Folder(spark, f"{tmp_path}/{name}"),
            2,
        )
        for name, values in grids.items()
    )
    assert single_result in larger_grid_results


def test_grid_search_samples_each_fold_once_for_all_candidates(
    spark, odd_dir, tmp_path, monkeypatch
):
    sample_limits = []
    original_at_most = TrainingSet.at_most

    def record_and_sample(data, rows, seed):
        sample_limits.append(rows)
        return original_at_most(data, rows, seed)

    monkeypatch.setattr(TrainingSet, "at_most", record_and_sample)
    data = TrainingSet(checkpointed(read_usable_records(spark, odd_dir)))
    grid = {"max_depth": (1, 2, 3)}
    grid_search(
        Tree(max_train_rows=40), grid, data, Folder(spark, str(tmp_path)), folds=2
    )
    assert sample_limits == [40, 40]


def test_forests_differing_only_in_size_fit_shared_trees_once(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(learners, "GROUP_TREES", 2)
    df = checkpointed(read_usable_records(spark, odd_dir))
    fit_calls = spy_on_fit(monkeypatch, RandomForestClassifier)
    data = TrainingSet(df)
    models = [
        Forest(num_trees, depth).fit(data)
        for num_trees, depth in ((2, 1), (2, 2), (3, 2), (4, 2))
    ]
    assert [estimator.getNumTrees() for estimator in fit_calls] == [2, 2, 1, 2]
    assert_same_rows(models[-1].nodes, Forest(4, 2).fit(TrainingSet(df)).nodes)


def test_grid_search_does_not_reuse_results_when_data_changes(
    spark, odd_dir, tmp_path, monkeypatch
):
    df = checkpointed(read_usable_records(spark, odd_dir))
    fit_calls = spy_on_fit(monkeypatch, Tree)
    for train_df in (df, df.repartition(2), df.withColumn("age", col("age") + 1)):
        grid_search(
            Tree(),
            {"max_depth": (1,)},
            TrainingSet(train_df),
            Folder(spark, str(tmp_path)),
            folds=2,
        )
    assert len(fit_calls) == 4


def create_dataset_with_saved_stump(base_dir, threshold: float) -> str:
    """Write customers who churn at age 50 or over, one deletion, and a stump that splits age at ``threshold``."""
    customers = [
        {
            **VALID_CUSTOMER,
            "row_no": i,
            "customer_id": i,
            "age": 30 + 10 * (i % 4),
            "exited": i % 4 // 2,
        }
        for i in range(101)
    ]
    leaves = [
        ("stump", "TL", None, None, 1.0, 0.1),
        ("stump", "TR", None, None, 1.0, 0.9),
    ]
    stump = [("stump", "T", "age", threshold, 2.0, 0.5), *leaves]
    deletion = {
        "update_id": 1,
        "customer_id": 0,
        "changed_at": START,
        "is_deleted": True,
    }
    return write_tables(
        base_dir,
        churn_records=customers,
        record_updates=[deletion],
        saved_forest_nodes=stump,
    )


def test_pipeline_resumes_after_crash(spark, medium_dir, tmp_path, monkeypatch):
    fit_calls = spy_on_fit(monkeypatch, Tree)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_write_failure(patch, "/confusion_matrix")
        churn_end_to_end(spark, medium_dir, tmp_path, SMALL_TREE)
    ingested_files = sorted(tmp_path.glob("churn_records.parquet/*"))

    scores = churn_end_to_end(spark, medium_dir, tmp_path, SMALL_TREE).toArrow()
    assert (len(fit_calls), sorted(tmp_path.glob("churn_records.parquet/*"))) == (
        1,
        ingested_files,
    )
    assert (tmp_path / "report/model_report.txt").exists()
    assert_same_rows(churn_end_to_end(spark, medium_dir, tmp_path, SMALL_TREE), scores)

    requests = query_duckdb(
        medium_dir, "SELECT DISTINCT request_id, age FROM form_requests"
    ).to_pandas()
    joined = requests.merge(scores.to_pandas(), validate="one_to_one")
    assert len(joined) == len(requests)
    assert joined.scored.equals(joined.risk_tier.notna())
    older_mean, younger_mean = (
        joined.churn_probability[joined.age.between(*ages)].mean()
        for ages in ((46, 60), (19, 30))
    )
    assert older_mean - younger_mean >= 0.15


def test_pipeline_fails_after_validation_report_when_class_is_missing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, export_lines=[("a.csv", 1, HEADER), ("a.csv", 2, csv_line())]
    )
    with pytest.raises(MissingClassError):
        churn_end_to_end(spark, data_dir, tmp_path / "out")
    assert (tmp_path / "out/validation_report").exists()
    assert not (tmp_path / "out/features").exists()

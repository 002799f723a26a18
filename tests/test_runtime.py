"""Tests for shared scratch space, bounded collects and Spark physical plans."""

import re
from unittest.mock import Mock

import pytest

from holdfast.errors import HoldfastError, TooManyRowsError
from holdfast.models.forest import ForestModel
from holdfast.models.linear import LinearModel
from holdfast.models.store import load_serving_model
from holdfast.plans import evaluation, exploration, ingest, splitting
from holdfast.runtime import (
    collect_at_most,
    repartition_small_scan,
    scratch_path,
    get_checkpoint_root,
)
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table
from tests.support import assert_same_rows, physical_plan


def test_scratch_paths_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "trial").startswith(checkpoint_dir)
    assert scratch_path(spark, "trial") != scratch_path(spark, "trial")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_rejects_cluster_without_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(HoldfastError, match="spark.checkpoint.dir"):
        get_checkpoint_root(cluster_session)


@pytest.mark.parametrize("job", [ingest.ingest_raw_csv, evaluation.roc_curve])
def test_result_does_not_depend_on_executor_cache(spark, odd_dir, job):
    result_df = job(spark, odd_dir)
    expected = result_df.toArrow()
    for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert_same_rows(result_df.select("*"), expected)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rules")) == 3
    with pytest.raises(TooManyRowsError, match="more than 3 rules"):
        collect_at_most(spark.range(4), 3, "rules")


def test_only_scans_with_few_partitions_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    single_partition_df, multi_partition_df = (
        spark.range(0, 1000, numPartitions=count) for count in (1, parallelism + 1)
    )
    assert (
        repartition_small_scan(single_partition_df, ["id"]).rdd.getNumPartitions()
        == parallelism
    )
    assert repartition_small_scan(multi_partition_df, ["id"]) is multi_partition_df


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (evaluation.threshold_sweep, {"model_name", "probability", "exited"}),
        (
            exploration.segment_churn_cube,
            {"geography", "gender", "age", "is_active_member", "exited"},
        ),
        (splitting.stratified_folds, {"row_no", "exited"}),
    ],
)
def test_job_uses_single_scan_with_column_pruning_and_predicate_pushdown(
    spark, odd_dir, job, columns
):
    plan = physical_plan(job(spark, odd_dir))
    [read_schema] = re.findall("ReadSchema: struct<(.*)>", plan)
    assert set(re.findall(r"(\w+):", read_schema)) == columns
    assert re.search(r"PushedFilters: .*In\(exited, \[0,1]\)", plan)


@pytest.mark.parametrize("family", [LinearModel, ForestModel])
def test_saved_models_score_without_shuffle_or_python_udfs(spark, small_dir, family):
    saved_model = load_serving_model(Folder(spark, small_dir), family)
    plan = physical_plan(
        saved_model.assess(read_table(spark, small_dir, "churn_records"), ["row_no"])
    )
    assert "Exchange" not in plan
    assert "Python" not in plan

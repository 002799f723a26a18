from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from holdfast.functions.features import MODEL_FEATURES
from holdfast.operators.sampling import Holdout, draw, find_mismatched_keys, with_folds
from holdfast.operators.scaling import Scaler
from holdfast.plans.common_sql import DISTINCT_RECORDS, USABLE_RECORDS
from holdfast.plans.splitting import (
    class_weights,
    standardize_train_test,
    stratified_split,
)
from tests.support import query_duckdb, assert_same_rows, read_parquet_output, to_pandas


def labelled(spark, stayed: int, churned: int):
    return spark.range(stayed + churned).selectExpr(
        "id AS row_no", f"int(id >= {stayed}) AS exited"
    )


def get_holdout_row_numbers(df, **holdout_kwargs) -> set[int]:
    return {
        row.row_no
        for row in Holdout.fit(df, "row_no", **holdout_kwargs).test(df).collect()
    }


@pytest.mark.parametrize(("stayed", "churned"), [(7962, 2038), (3, 2), (8, 0), (0, 0)])
def test_holdout_samples_exact_fraction_of_each_class(spark, stayed, churned):
    class_counts = Counter(
        key >= stayed
        for key in get_holdout_row_numbers(labelled(spark, stayed, churned))
    )
    assert (class_counts[False], class_counts[True]) == (
        round(stayed / 5),
        round(churned / 5),
    )


def test_split_depends_on_seed_but_not_on_partitioning(spark):
    df = labelled(spark, 800, 200)
    holdout_keys = get_holdout_row_numbers(df)
    assert (
        get_holdout_row_numbers(df.orderBy(desc("row_no")).repartition(3))
        == holdout_keys
    )
    assert len(get_holdout_row_numbers(df, seed=43) & holdout_keys) < 70


def test_split_is_uniform_across_row_numbers(spark):
    decile_counts = Counter(
        key // 2000 for key in get_holdout_row_numbers(labelled(spark, 20_000, 0))
    )
    assert all(0.17 < decile_counts[decile] / 2000 < 0.23 for decile in range(10))


def test_rejects_invalid_split_parameters(spark):
    with pytest.raises(ValueError, match="test_share"):
        get_holdout_row_numbers(labelled(spark, 5, 5), test_share=1.5)
    with pytest.raises(ValueError, match="folds"):
        with_folds(labelled(spark, 5, 5), col("row_no"), 1)


def test_shuffled_folds_are_balanced_within_each_class(spark):
    folds_df = with_folds(labelled(spark, 103, 3), draw("row_no"), 5)
    sizes = Counter((row.exited, row.fold) for row in folds_df.collect())
    assert [[sizes[label, fold] for fold in range(5)] for label in (0, 1)] == [
        [21, 21, 21, 20, 20],
        [1, 1, 1, 0, 0],
    ]


def test_find_mismatched_keys_detects_missing_duplicate_and_unexpected_keys(spark):
    source_df, assigned_df = (
        spark.sql(f"SELECT explode(array({keys})) AS key")
        for keys in ("1, 1, 2, 3", "1, 3, 3, 4")
    )
    assert sorted(
        row.key for row in find_mismatched_keys(source_df, assigned_df, "key").collect()
    ) == [2, 3, 4]


def test_written_splits_contain_each_labelled_record_once_and_unchanged(
    spark, odd_dir, tmp_path
):
    assignments = to_pandas(stratified_split(spark, odd_dir, tmp_path))
    combined_df = spark.read.parquet(str(tmp_path / "train"), str(tmp_path / "test"))
    assert_same_rows(
        combined_df,
        query_duckdb(odd_dir, f"FROM {DISTINCT_RECORDS} WHERE exited IN (0, 1)"),
    )
    assert set(assignments.row_no[assignments.split == "test"]) == set(
        read_parquet_output(tmp_path / "test")["row_no"].to_pylist()
    )
    for _, group in assignments.groupby("exited"):
        assert (group.split == "test").sum() == round(len(group) / 5)


def test_written_weights_balance_classes(spark, odd_dir, tmp_path):
    class_weights(spark, odd_dir, tmp_path)
    records = read_parquet_output(tmp_path / "weighted_records").to_pandas()
    totals = records.groupby("exited")[["balanced_weight", "boosting_weight"]].sum()
    assert records.row_no.is_unique
    assert totals.balanced_weight.tolist() == pytest.approx([len(records) / 2] * 2)
    assert totals.boosting_weight.tolist() == pytest.approx(
        [(records.exited == 0).sum()] * 2
    )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_both_splits_are_standardized_with_training_statistics(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    features = list(MODEL_FEATURES)
    scaled = (
        to_pandas(standardize_train_test(spark, data_dir, tmp_path))
        .set_index("row_no")
        .sort_index()
    )
    raw = (
        query_duckdb(data_dir, f"FROM {USABLE_RECORDS}")
        .to_pandas()
        .set_index("row_no")
        .sort_index()[features]
    )
    train = raw[scaled.split == "train"]
    mean = train.mean()
    std = train.std(ddof=0).replace(0, 1)
    np.testing.assert_allclose(scaled[features], (raw - mean) / std, atol=1e-9)
    scaler = (
        read_parquet_output(tmp_path / "scaler")
        .to_pandas()
        .set_index("feature")
        .loc[features]
    )
    np.testing.assert_allclose(scaler, np.column_stack([mean, std]))


def test_constant_feature_scales_to_exactly_zero(spark):
    df = spark.range(0, 1000, numPartitions=7).selectExpr("0.1D AS steady")
    scaler = Scaler.fit(df, ["steady"])
    assert scaler == Scaler({"steady": 0.1}, {"steady": 1.0})
    assert scaler.transform(df).distinct().collect() == [(0.0,)]


def test_empty_input_returns_empty_splits(spark, empty_dir):
    assert (
        stratified_split(spark, empty_dir).count()
        == standardize_train_test(spark, empty_dir).count()
        == 0
    )

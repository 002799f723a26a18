"""Tests for training on tables whose schema differs from the churn extract. The ticket data is synthetic."""

import csv

import pytest

from holdfast.models.store import load_model
from holdfast.operators import any_table
from holdfast.plans.any_table import train_on_any_table, train_on_files, train_on_table
from holdfast.sources.folder import Folder
from holdfast.sources.tables import create_small_df


def test_auc_is_in_expected_range_for_both_tables(spark, medium_dir):
    churn, returns = sorted(train_on_any_table(spark, medium_dir).collect())
    assert 0.8 <= churn.roc_auc <= 0.95 and 0.4 <= returns.roc_auc <= 0.6
    assert (returns.n_features, returns.n_unusable) == (5, 0)


def test_model_trained_on_csv_scores_new_rows(spark, tmp_path):
    rows = [
        ("a\nb" if n % 2 else "c", ["1", "1.0", "2", ""][n % 4], f"{n % 5}.0", n % 2)
        for n in range(100)
    ]
    with open(tmp_path / "tickets.csv", "w", newline="") as file:
        invalid_rows = [("c", 1, "NA", 1), ("c", 1, 3, 7), ("too", "short")]
        csv.writer(file).writerows(
            [("The Note", "tier", "exited", "lost"), *rows, *invalid_rows]
        )
    columns = {"categories": ["The Note", "tier", "absent"], "numbers": ["exited"]}
    model_dir = tmp_path / "model"
    result = train_on_files(
        spark, tmp_path / "tickets.csv", "lost", model_dir, **columns, csv=True
    )
    assert result.collect() == [(3, 3, 80, 20, 1.0)]

    tickets_df = create_small_df(
        spark, [("a\nb", 1, 2), ("c", 9, 2)], "`The Note` string, tier int, exited int"
    )
    scored_df = load_model(Folder(spark, str(model_dir))).assess(tickets_df, [])
    assert [row.risk_tier for row in scored_df.collect()] == ["high", "low"]


def test_split_keeps_duplicates_and_is_independent_of_row_order(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(any_table, "COPIES_PER_TASK", 7)
    input_df = spark.range(300).selectExpr(
        "id % 3 = 0 AS label", "least(id, 40) AS number"
    )
    first, second = (
        train_on_table(
            df, "label", [], ["number"], Folder(spark, str(tmp_path))
        ).first()
        for df in (input_df, input_df.repartition(5))
    )
    assert first[:4] == (1, 0, 240, 60) and first == pytest.approx(second)

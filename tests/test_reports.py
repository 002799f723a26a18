"""Tests for the output files written by the validation, exploration and reporting jobs."""

import json

import pyarrow.parquet as pq
import pytest

from holdfast.errors import SchemaMismatchError
from holdfast.plans.evaluation import model_report_text
from holdfast.plans.exploration import explore_churn_report
from holdfast.plans.profiling import profile_raw_records
from holdfast.plans.quality import quarantine_form_requests, validate_raw_records
from holdfast.schema import INPUTS, RECORD_TYPES, TABLE_SCHEMAS
from tests.odd_data import VALID_CUSTOMER, START
from tests.support import (
    arrow_table,
    query_duckdb,
    assert_same_rows,
    read_parquet_output,
    write_tables,
)

EXPECTED_REPORT = """\
Model Evaluation Report
=======================

Accuracy: 0.8270
Precision: 0.5594
Recall: 0.7157
F1: 0.6280
ROC-AUC: 0.7856

Classification Report
---------------------
              precision    recall  f1-score   support

      Stayed       0.92      0.86      0.89      1592
     Churned       0.56      0.72      0.63       408

    accuracy                           0.83      2000
   macro avg       0.74      0.79      0.76      2000
weighted avg       0.85      0.83      0.83      2000"""


def test_writes_one_report_per_model_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "out"
    model_count = (
        model_report_text(spark, odd_dir, output_dir)
        .select("model_name")
        .distinct()
        .count()
    )
    files = list(output_dir.glob("reports/*/*.txt"))
    assert (
        len({file.parent.name.lower() for file in files}) == len(files) == model_count
    )

    model_report_text(
        spark,
        write_tables(tmp_path, past_scores=[(1, "solo", 1, START, 0.7, 1)]),
        output_dir,
    )
    [file] = output_dir.glob("reports/*/*.txt")
    assert file.parent.name == "model=solo"
    assert "Recall: 1.0000\nF1: 1.0000\nROC-AUC: nan\n" in file.read_text()


def test_validation_allows_missing_identifier_and_leakage_columns(spark, tmp_path):
    records = arrow_table(
        "churn_records",
        [VALID_CUSTOMER, VALID_CUSTOMER, {**VALID_CUSTOMER, "age": None}],
    )
    pq.write_table(
        records.drop_columns(["row_no", "complain"]), tmp_path / "churn_records.parquet"
    )
    validate_raw_records(spark, tmp_path, tmp_path / "out")
    report = (
        read_parquet_output(tmp_path / "out/validation_report")
        .to_pandas()
        .set_index(["check_name", "subject"])
        .n
    )
    assert (report["full_row_duplicates", "all"], report["missing_values", "age"]) == (
        1,
        1,
    )
    assert (report["column_count", "all"], report["kept_column_count", "all"]) == (
        16,
        14,
    )
    assert set(read_parquet_output(tmp_path / "out/cleaned_records").column_names) == {
        *INPUTS,
        "exited",
    }


def test_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    records = (
        arrow_table("churn_records", [VALID_CUSTOMER])
        .drop_columns(["age", "tenure"])
        .append_column("tenure", [["3"]])
    )
    pq.write_table(records, tmp_path / "churn_records.parquet")
    with pytest.raises(
        SchemaMismatchError,
        match="age is absent, expected int; tenure is string, expected int",
    ):
        validate_raw_records(spark, tmp_path)


def test_every_request_is_written_unchanged_as_valid_or_quarantined(
    spark, odd_dir, tmp_path
):
    invalid_df = quarantine_form_requests(spark, odd_dir, tmp_path)
    valid_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / f"{name}_requests"))
        for name in ("valid", "quarantined")
    )
    assert_same_rows(quarantined_df.select(invalid_df.columns), invalid_df)
    all_requests_df = valid_df.union(
        quarantined_df.select(*TABLE_SCHEMAS["form_requests"])
    )
    assert_same_rows(
        all_requests_df, query_duckdb(odd_dir, "SELECT DISTINCT * FROM form_requests")
    )


def test_profile_is_written_with_shape_and_types(spark, odd_dir, tmp_path):
    assert_same_rows(
        profile_raw_records(spark, odd_dir, tmp_path),
        read_parquet_output(tmp_path / "profile"),
    )
    row_count = len(query_duckdb(odd_dir, "FROM churn_records"))
    assert json.loads((tmp_path / "shape.json").read_text()) == {
        "rows": row_count,
        "columns": 18,
        "types": RECORD_TYPES,
    }


def test_chart_tables_are_overwritten_and_histograms_have_unit_area(
    spark, odd_dir, small_dir, tmp_path
):
    explore_churn_report(spark, odd_dir, tmp_path)
    point_count = explore_churn_report(spark, small_dir, tmp_path).count()
    charts = {
        name: read_parquet_output(tmp_path / name)
        for name in ("churn_rates", "correlations", "complaints", "histograms")
    }
    assert sum(map(len, charts.values())) == point_count
    assert "(all)" not in charts["churn_rates"]["segment"].to_pylist()
    bins = charts["histograms"].to_pandas()
    areas = (
        (bins.density * (bins.bin_end - bins.bin_start))
        .groupby([bins.column_name, bins.exited])
        .sum()
    )
    assert areas.tolist() == pytest.approx([1.0] * 10)

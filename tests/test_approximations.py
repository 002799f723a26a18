"""Tests that approximate jobs stay within their error bounds relative to exact results."""

import numpy as np
import pytest

from holdfast.operators import auc_bounds
from holdfast.operators.auc_bounds import bootstrap_auc
from holdfast.operators.distributions import class_densities
from holdfast.operators.sketches import approx_distinct, frequent_values
from holdfast.plans.common_sql import EVALUATION_CASES, LABELLED_RECORDS
from holdfast.plans.evaluation import approx_roc_auc, bootstrap_auc_intervals
from holdfast.plans.exploration import class_density_curves
from holdfast.plans.profiling import (
    approx_distinct_counts,
    approx_frequent_values,
    approx_numeric_summary,
)
from holdfast.schema import CONTINUOUS_INPUTS, INPUTS, NUMERIC_INPUTS, RECORD_COLUMNS
from tests.support import query_duckdb, assert_same_rows, pairwise_auc, to_pandas


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, source):
    return query_duckdb(data_dir, f"FROM {source}").to_pandas()


def finite_sorted(values) -> np.ndarray:
    values = values.to_numpy(float)
    return np.sort(values[np.isfinite(values)])


def test_quartiles_are_within_rank_error_bound(spark, data_dir):
    records = table(data_dir, LABELLED_RECORDS)
    summary = approx_numeric_summary(spark, data_dir).collect()
    assert len(summary) == 2 * len(NUMERIC_INPUTS)
    for row in summary:
        values = finite_sorted(records[records.exited == row.exited][row.column_name])
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            low, high = np.quantile(
                values, [quantile - 0.001, quantile + 0.001], method="inverted_cdf"
            )
            assert low <= estimate <= high


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    records = table(data_dir, "churn_records")
    estimates = approx_distinct_counts(spark, data_dir).collect()
    assert [row.column_name for row in estimates] == list(RECORD_COLUMNS)
    for row in estimates:
        assert row.n_distinct <= row.n_present == records[row.column_name].count()
        assert row.n_distinct == pytest.approx(
            records[row.column_name].nunique(), rel=0.03
        )


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    estimates = to_pandas(approx_frequent_values(spark, data_dir))
    for name in {"customer_id", *INPUTS} - {"balance", "estimated_salary"}:
        counts = table(
            data_dir, f"form_requests SELECT {name}::VARCHAR AS value"
        ).value.value_counts()
        frequent = estimates[estimates.column_name == name].set_index("item")
        n = counts.sum()
        assert (
            set(counts.index[counts >= 0.01 * n])
            <= set(frequent.index)
            <= set(counts.index[counts >= 0.005 * n])
        )
        assert (frequent.n_present == n).all()
        assert ((frequent.n_estimate - counts[frequent.index]).abs() <= 0.001 * n).all()


def test_sketch_error_bounds_hold_when_cardinality_exceeds_capacity(spark):
    df = spark.range(400_000).selectExpr(
        "if(id % 100 = 0, -1, if(id % 250 = 1, -2, id)) AS v"
    )
    [frequent] = frequent_values(df, ["v"]).collect()
    assert (frequent.item, frequent.n_estimate) == ("-1", pytest.approx(4000, abs=400))
    assert approx_distinct(df).first().n_distinct == pytest.approx(394_402, rel=0.03)


def test_density_curves_match_exact_kde(spark, data_dir):
    records = table(data_dir, LABELLED_RECORDS)
    curves = to_pandas(class_density_curves(spark, data_dir))
    assert len(curves) == len(CONTINUOUS_INPUTS) * 2 * 200
    for (name, label), curve in curves.sort_values("point_no").groupby(
        ["column_name", "exited"]
    ):
        all_values = finite_sorted(records[name])
        values = finite_sorted(records[records.exited == label][name])
        x = np.linspace(all_values[0], all_values[-1], 200)
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = np.exp(-0.5 * ((x[:, None] - values) / bandwidth) ** 2).mean(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        np.testing.assert_allclose(curve.x, x, atol=1e-6)
        np.testing.assert_allclose(curve.bandwidth, bandwidth)
        np.testing.assert_allclose(curve.density, exact, atol=0.002 * exact.max())


def test_zero_variance_class_has_no_density_curve(spark):
    df = spark.range(0, 999, numPartitions=7).selectExpr(
        "int(id % 2) AS exited", "if(id % 2 = 0, 0.1D, id) AS value"
    )
    assert class_densities(df, ["value"]).select("exited").distinct().collect() == [
        (1,)
    ]


def test_approx_auc_bounds_contain_exact_auc(spark, data_dir):
    estimates = {
        row.model_name: row for row in approx_roc_auc(spark, data_dir).collect()
    }
    models = table(data_dir, EVALUATION_CASES).groupby("model_name")
    assert estimates.keys() == models.groups.keys()
    for name, cases in models:
        row = estimates[name]
        assert (row.n_stayed, row.n_churned) == (
            (cases.exited == 0).sum(),
            cases.exited.sum(),
        )
        if cases.exited.nunique() == 1:
            assert (row.roc_auc, row.auc_low, row.auc_high) == (None, None, None)
        else:
            assert (
                0
                <= row.auc_low
                <= pairwise_auc(cases.exited, cases.probability)
                <= row.auc_high
                <= 1
            )
            assert row.auc_low <= row.roc_auc <= row.auc_high <= row.auc_low + 0.003


def delong_standard_error(cases) -> float:
    positives, negatives = (
        cases.probability[cases.exited == label].to_numpy() for label in (1, 0)
    )
    concordance = (np.sign(positives[:, None] - negatives) + 1) / 2
    return np.sqrt(
        concordance.mean(axis=1).var(ddof=1) / len(positives)
        + concordance.mean(axis=0).var(ddof=1) / len(negatives)
    )


def test_bootstrap_intervals_match_normal_approximation(
    spark, data_dir, monkeypatch, as_if_large
):
    monkeypatch.setattr(auc_bounds, "BLOCK_SCORES", 64)
    intervals = {
        row.model_name: row
        for row in bootstrap_auc_intervals(spark, data_dir).collect()
    }
    models = {
        name: cases
        for name, cases in table(data_dir, EVALUATION_CASES).groupby("model_name")
        if cases.exited.nunique() > 1
    }
    assert intervals.keys() == models.keys()
    for name, cases in models.items():
        row, auc, std_err = (
            intervals[name],
            pairwise_auc(cases.exited, cases.probability),
            delong_standard_error(cases),
        )
        assert (row.n_cases, row.roc_auc) == (len(cases), pytest.approx(auc))
        assert (row.auc_low, row.auc_high) == pytest.approx(
            (auc - 1.96 * std_err, auc + 1.96 * std_err), abs=0.7 * std_err
        )


def test_bootstrap_is_independent_of_partitioning(spark):
    cases = spark.range(500).selectExpr(
        "'m' AS model", "int(id % 3 = 0) AS exited", "id % 97 / 97 AS probability"
    )
    assert_same_rows(
        bootstrap_auc(cases, ["model"]), bootstrap_auc(cases.repartition(3), ["model"])
    )


def test_approximate_jobs_handle_empty_tables(spark, empty_dir):
    for job in (approx_numeric_summary, approx_frequent_values, class_density_curves):
        assert job(spark, empty_dir).isEmpty()
    for job in (approx_roc_auc, bootstrap_auc_intervals):
        assert job(spark, empty_dir).isEmpty()
    assert approx_distinct_counts(spark, empty_dir).collect() == [
        (name, 0, 0) for name in RECORD_COLUMNS
    ]

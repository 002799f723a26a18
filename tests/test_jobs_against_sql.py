"""Compare every job that can be expressed in SQL with its reference query, run in DuckDB."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from holdfast.jobs import JOBS
from holdfast.plans import (
    evaluation,
    exploration,
    features,
    ingest,
    quality,
    score_logs,
    scoring,
)
from tests.support import query_duckdb, assert_same_rows, physical_plan, write_tables

# Jobs that use a different code path when groups are too large for one task and lookups are too large to broadcast.
SIZE_DEPENDENT_JOBS = (
    ingest.ingest_raw_csv,
    quality.validate_raw_records,
    quality.repeated_customer_ids,
    quality.unseen_category_levels,
    features.encode_with_fitted_levels,
    features.input_drift_by_month,
    exploration.segment_churn_rates,
    exploration.single_feature_auc,
    scoring.retention_outreach_list,
    score_logs.label_served_scores,
    evaluation.roc_curve,
    evaluation.campaign_budget_thresholds,
    evaluation.segment_model_metrics,
    evaluation.monthly_metric_regressions,
)


def statement_of(job) -> str | None:
    sql_module = f"{job.__module__}_sql"
    return (
        getattr(import_module(sql_module), job.__name__.upper(), None)
        if find_spec(sql_module)
        else None
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("job", list(filter(statement_of, JOBS)))
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    assert_same_rows(result_df, query_duckdb(data_dir, statement_of(job)))
    assert not [
        node
        for node in ("Cartesian", "NestedLoopJoin", "BatchEvalPython")
        if node in physical_plan(result_df)
    ]


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_job_matches_reference_sql_on_large_table_code_path(
    spark, odd_dir, as_if_large, job
):
    assert_same_rows(job(spark, odd_dir), query_duckdb(odd_dir, statement_of(job)))

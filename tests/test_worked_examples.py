"""Tests that check jobs against hand-calculated results on small tables. All data is synthetic."""

import json
import math
from datetime import date

import pytest

from holdfast.operators.rules import FieldRule, failed_rule_columns
from holdfast.plans import evaluation, exploration, features, ingest, quality, scoring
from holdfast.sources.tables import create_small_df
from tests.odd_data import VALID_CUSTOMER, HEADER, START, at
from tests.support import write_tables

# Two retained and two churned customers. One churned customer is younger than a retained one.
CUSTOMER_ROWS = [
    {
        **VALID_CUSTOMER,
        "row_no": i,
        "customer_id": i,
        "geography": country,
        "age": age,
        "exited": label,
        "complain": label,
    }
    for i, (country, age, label) in enumerate(
        [("France", 20, 0), ("France", 30, 1), ("France", 40, 0), ("Spain", 50, 1)]
    )
]


def scores(*cases: tuple, model: str = "m") -> list[tuple]:
    """Build score rows for customers 0, 1, ... from ``(probability, label[, day])`` tuples."""
    return [
        (i, model, i, at(24 * sum(day)), probability, label)
        for i, (probability, label, *day) in enumerate(cases)
    ]


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner that maps the first ``num_key_columns`` values of each result row to the rest."""

    def run_job(job, num_key_columns: int = 1, **tables) -> dict:
        rows = job(spark, write_tables(tmp_path, **tables)).collect()
        return {
            row[0] if num_key_columns == 1 else row[:num_key_columns]: pytest.approx(
                row[num_key_columns:]
            )
            for row in rows
        }

    return run_job


def test_lowest_cost_threshold_can_target_no_customers_or_all_customers(run):
    score_rows = scores((0.9, 0), (0.2, 0), model="no_churners") + scores(
        (0.9, 0), (0.8, 0), (0.7, 1), model="stayers_on_top"
    )
    result = run(
        evaluation.retention_cost_thresholds,
        2,
        past_scores=score_rows + scores((0.9, 1), (0.0, 0)),
    )
    assert result["no_churners", 20] == (0.9, 0, 0, 0, 0, 0)
    assert result["stayers_on_top", 2] == (0.9, 0, 0, 1, 2, 0)
    assert result["stayers_on_top", 5] == (-1, 1, 2, 0, 2, 3)
    assert result["m", 1] == (0, 1, 0, 0, 0, 1)


def test_campaign_budget_thresholds(run):
    result = run(
        evaluation.campaign_budget_thresholds,
        2,
        past_scores=scores((0.9, 1), (0.5, 0), (0.5, 1), (0.1, 0)),
    )
    assert result["m", 20] == (1, 0.9, 1, 1, 0.5, 2)
    assert result["m", 50] == (2, 0.5, 1, 0.5, 0.5, 1)
    assert result["m", 60] == (3, 0.5, 2, 2 / 3, 1, 4 / 3)


def test_segment_model_metrics(run):
    score_rows = scores((0.9, 1), (0.6, 0), (0.4, 1), (0.7, 1), (0.1, 0))
    result = run(
        evaluation.segment_model_metrics,
        3,
        past_scores=score_rows,
        churn_records=CUSTOMER_ROWS,
    )
    assert result["m", "geography", "France"] == (3, 0.5, 0.5, 0.5)
    assert result["m", "geography", "Spain"] == (1, 1, 1, None)
    assert result["m", "gender", "(unknown)"] == (1, 0, 0, None)


def test_monthly_metrics_are_compared_only_with_previous_calendar_month(run):
    score_rows = scores(
        (0.9, 1, 5),
        (0.1, 0, 5),
        (0.5, 1, 40),
        (0.5, 0, 40),
        (0.1, 1, 100),
        (0.9, 0, 100),
    )
    assert run(evaluation.monthly_metric_regressions, 2, past_scores=score_rows) == {
        ("m", date(2025, 1, 1)): (2, 0.5, 1, None, False),
        ("m", date(2025, 2, 1)): (2, 0.5, 0.5, 1, True),
        ("m", date(2025, 4, 1)): (2, 0.5, 0, None, False),
    }


def test_input_drift_by_month(run):
    request_values = enumerate(
        [("France", 20), ("Spain", 30), ("Spain", 35), ("Spain", 50)]
    )
    requests = [
        {"request_id": i, "submitted_at": START, "geography": country, "age": age}
        for i, (country, age) in request_values
    ]
    result = run(
        features.input_drift_by_month,
        2,
        churn_records=CUSTOMER_ROWS,
        form_requests=requests,
    )
    assert result[date(2024, 12, 1), "geography"] == (4, math.log(3))
    assert result[date(2024, 12, 1), "age"] == (4, 0)
    assert result[date(2024, 12, 1), "gender"] == (4, 2 * 0.9999 * math.log(10_000))


def test_segment_churn_rates(run):
    result = run(exploration.segment_churn_rates, 2, churn_records=CUSTOMER_ROWS)
    assert result["geography", "Spain"] == (1, 1, 100, 2, 1)
    assert result["geography", "France"] == (3, 1, 100 / 3, 2 / 3, 2)
    assert result["age_group", "18-30"] == (2, 1, 50, 1, 2)


def test_feature_correlation_matrix(run):
    result = run(exploration.feature_correlation_matrix, 2, churn_records=CUSTOMER_ROWS)
    assert result["age", "exited"] == (4, 1 / math.sqrt(5))
    assert result["exited", "geography_spain"] == (4, 1 / math.sqrt(3))
    assert result["tenure", "tenure"] == (4, None)


def test_leakage_scan(run):
    result = run(exploration.leakage_scan, churn_records=CUSTOMER_ROWS)
    assert result["complain"] == (4, 1, 1, True)
    assert result["age"] == (4, 0, 1 / math.sqrt(5), False)
    assert result["has_cr_card"] == (4, 0.5, None, False)


def test_single_feature_auc(run):
    result = run(exploration.single_feature_auc, churn_records=CUSTOMER_ROWS)
    assert result["age"] == (2, 2, 30, 40, 0.75)
    assert result["age_group_31_45"] == (2, 2, 0.5, 0, 0.25)


def test_saved_model_importance(run):
    linear_model = [
        ("intercept", 0.0, 1.0, 9.0),
        ("age", 0.0, 1.0, 0.5),
        ("balance", 0.0, 1.0, -2.0),
    ]
    splits = [("t", "T", "age", 1.0, 8.0, 0.5), ("t", "TR", "tenure", 1.0, 6.0, 2 / 3)]
    leaves = [
        ("t", path, None, None, *stats)
        for path, *stats in [("TL", 2, 0), ("TRL", 2, 0), ("TRR", 4, 1)]
    ]
    assert run(
        scoring.saved_model_importance,
        2,
        saved_linear_model=linear_model,
        saved_forest_nodes=splits + leaves,
    ) == {
        ("linear", 1): ("balance", 2),
        ("linear", 2): ("age", 0.5),
        ("forest", 1): ("tenure", 2 / 3),
        ("forest", 2): ("age", 1 / 3),
    }


PAYLOADS = [
    (i, None, START, json.dumps(payload))
    for i, payload in enumerate(
        [{"Age": 50, "age": 1}, {"Age": "50"}, {"Age": None}, {"x": {"Age": 1}}, [1]]
    )
]


def test_payload_key_audit(run):
    result = run(quality.payload_key_audit, score_payloads=PAYLOADS)
    assert len(result) == 15
    assert result["Age"] == (True, 3, 1, 1, 1)
    assert result["age"] == (False, 1, 3, 0, 0)


def test_align_payload_features(run):
    linear_model = [("age", 40.0, 5.0, 1.0), ("retired", 3.0, 0.0, 1.0)]
    result = run(
        features.align_payload_features,
        2,
        score_payloads=PAYLOADS,
        saved_linear_model=linear_model,
    )
    assert len(result) == 8
    assert [result[payload_id, "age"] for payload_id in (0, 1, 3)] == [
        (50, False, 2),
        (None, False, None),
        (0, True, -8),
    ]
    assert result[0, "retired"] == (0, True, -3)


def test_export_header_check(run):
    lines = [
        ("a", 1, HEADER),
        ("a", 2, "x"),
        ("a", 3, ""),
        ("b", 1, HEADER.replace("Surname", "Name") + ',"A,B"'),
    ]
    result = run(
        ingest.export_header_check,
        export_lines=[*lines, ("c", 1, HEADER.replace("Age", "age"))],
    )
    assert result == {
        "a": (18, "", "", True, True, 1),
        "b": (19, "Surname", "Name,A,B", False, True, 0),
        "c": (18, "Age", "age", False, False, 0),
    }


def test_record_domain_violations(run):
    rules = [
        ("ages", "churn_records", "age", 30, 40, None),
        ("lands", "churn_records", "geography", 0, 0, ["Spain"]),
    ]
    result = run(
        quality.record_domain_violations,
        churn_records=[*CUSTOMER_ROWS, {"row_no": 9}],
        field_rules=rules,
    )
    assert result == {
        "ages": ("age", 5, 1, 1, 1, 0),
        "lands": ("geography", 5, 1, 0, 0, 3),
    }


def test_validation_handles_two_thousand_rules(spark):
    rules = [
        FieldRule(f"rule_{limit}", "age", "int", max_value=limit)
        for limit in range(2000)
    ]
    assert (
        create_small_df(spark, [(50,)], "age int")
        .withColumns(failed_rule_columns(rules))
        .first()
        .n_failed
        == 50
    )

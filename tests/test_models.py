"""Tests for model scoring, explanation and persistence, using plain Python reference implementations."""

import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from holdfast.errors import EmptyModelError, HoldfastError, TooManyRowsError
from holdfast.functions.features import is_complete
from holdfast.models.forest import ForestModel
from holdfast.models.linear import LinearModel, Term
from holdfast.models.shapley import shapley_values
from holdfast.models.store import (
    ModelRegistry,
    SavedModel,
    load_model,
    save_model,
    load_serving_model,
)
from holdfast.operators.features import feature_table
from holdfast.plans.common_sql import (
    HAS_COMPLETE_FEATURES,
    LATEST_RECORDS,
    features,
    forest_scores,
)
from holdfast.plans.features import build_feature_table
from holdfast.plans.scoring import (
    assess_form_requests,
    forest_shapley_values,
    linear_risk_drivers,
    predict_customer,
    predict_from_payloads,
    retention_outreach_list,
    score_feature_table,
    what_if_risk_curves,
)
from holdfast.schema import INPUTS
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table
from tests.odd_data import VALID_CUSTOMER, FOREST, VALID_PAYLOAD, START
from tests.support import (
    SimulatedCrash,
    query_duckdb,
    create_input_df,
    inject_write_failure,
    read_parquet_output,
    to_pandas,
    write_tables,
)

NODES = {
    (tree, path): node
    for tree, path, *node in FOREST
    if all(math.isfinite(value or 0) for value in node[1:])
}
ROOTS = sorted(tree for tree, path in NODES if path == "T")
SPLIT_FEATURES = [
    "age",
    "balance_salary_ratio",
    "geography_germany",
    "has_mortgage",
    "is_active_member",
]


def expected_tree_prediction(row: dict, known, tree: str, path: str = "T") -> float:
    """Return the tree's churn probability, following splits on ``known`` features and averaging over other splits."""
    feature, threshold, _, churn_rate = NODES[tree, path]
    children = [path + side for side in "LR" if (tree, path + side) in NODES]
    if feature is None or threshold is None or len(children) < 2:
        return churn_rate
    child_predictions = [
        expected_tree_prediction(row, known, tree, child) for child in children
    ]
    weights = [NODES[tree, child][2] for child in children]
    if feature in known:
        return child_predictions[row.get(feature, 0) > threshold]
    return np.average(child_predictions, weights=weights if sum(weights) else None)


def expected_forest_prediction(row: dict, known=SPLIT_FEATURES) -> float:
    return np.mean([expected_tree_prediction(row, known, tree) for tree in ROOTS])


def brute_force_shapley_value(row: dict, feature: str) -> float:
    other_features = [name for name in SPLIT_FEATURES if name != feature]
    subsets_by_size = [
        list(combinations(other_features, size))
        for size in range(len(other_features) + 1)
    ]
    contributions_by_size = [
        [
            expected_forest_prediction(row, (*known, feature))
            - expected_forest_prediction(row, known)
            for known in subsets
        ]
        for subsets in subsets_by_size
    ]
    return np.mean([np.mean(contributions) for contributions in contributions_by_size])


@pytest.fixture
def rows(spark, odd_dir):
    return feature_table(read_table(spark, odd_dir, "churn_records"))


@pytest.fixture(
    params=[{}, {"expression_nodes": 0}, {"expression_nodes": 0, "part_nodes": 11}],
    ids=["as_expression", "as_arrays", "in_parts"],
)
def forest(spark, request):
    return replace(
        ForestModel.from_table(create_input_df(spark, "saved_forest_nodes", FOREST)),
        **request.param,
    )


def constant_model(logit: float) -> SavedModel:
    return SavedModel(LinearModel([Term("intercept", 0.0, 1.0, logit)]))


def test_forest_scoring_strategies_match_reference_tree_traversal(forest, rows):
    for row in forest.score(rows.withColumn("complete", is_complete())).collect():
        assert row.probability == (
            pytest.approx(expected_forest_prediction(row.asDict()))
            if row.complete
            else None
        )


def test_hundreds_of_stumps_score_as_one_expression(spark, rows):
    stump = [
        ("T", "age", 40.0, 2.0, 0.5),
        ("TL", None, None, 1.0, 0.25),
        ("TR", None, None, 1.0, 0.75),
    ]
    nodes_df = create_input_df(
        spark,
        "saved_forest_nodes",
        [(f"stump_{i}", *node) for i in range(660) for node in stump],
    )
    scored_df = ForestModel.from_table(nodes_df).score(rows.where(is_complete()))
    assert {(row.age > 40, row.probability) for row in scored_df.collect()} == {
        (False, 0.25),
        (True, 0.75),
    }


def test_shapley_values_match_brute_force(forest, rows):
    sample_df = rows.where(is_complete()).where("row_no < 150")
    explanations = shapley_values(forest, sample_df, sample_df.columns).collect()
    assert sorted(row.feature for row in explanations) == sorted(
        SPLIT_FEATURES * sample_df.count()
    )
    for row in explanations:
        assert row.base_value == pytest.approx(expected_forest_prediction({}, known=()))
        assert row.contribution == pytest.approx(
            brute_force_shapley_value(row.asDict(), row.feature), abs=1e-12
        )


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
def test_shapley_values_sum_to_probability_for_high_risk_customers(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    scores_sql = forest_scores(features(LATEST_RECORDS, "customer_id"), "customer_id")
    high_risk = query_duckdb(
        data_dir, f"FROM {scores_sql} WHERE round(probability, 4) >= 0.6"
    ).to_pandas()
    explanations = to_pandas(forest_shapley_values(spark, data_dir)).groupby(
        "customer_id"
    )
    totals = explanations.base_value.first() + explanations.contribution.sum()
    assert totals.to_dict() == pytest.approx(
        high_risk.set_index("customer_id").probability.to_dict()
    )


def test_forest_without_splits_returns_no_shapley_values(spark, rows):
    forest = ForestModel.from_table(
        create_input_df(
            spark, "saved_forest_nodes", [node for node in FOREST if node[0] == "stump"]
        )
    )
    assert shapley_values(forest, rows.where(is_complete()), ["row_no"]).collect() == []


def test_rejects_tree_too_large_to_broadcast(spark, rows):
    forest = ForestModel(
        create_input_df(spark, "saved_forest_nodes", FOREST),
        expression_nodes=0,
        part_nodes=10,
    )
    with pytest.raises(TooManyRowsError, match="in one tree"):
        forest.score(rows)


def test_rejects_model_without_valid_terms_or_trees(spark):
    with pytest.raises(EmptyModelError):
        LinearModel.from_table(
            create_input_df(spark, "saved_linear_model", [("age", 0.0, 1.0, math.nan)])
        )
    for nodes in ([], [node for node in FOREST if node[0] == "rootless"]):
        with pytest.raises(EmptyModelError):
            ForestModel.from_table(create_input_df(spark, "saved_forest_nodes", nodes))


@pytest.mark.parametrize(
    ("logit", "probability"), [(-1e300, 0.0), (0.0, 0.5), (1e300, 1.0)]
)
def test_probability_saturates_at_extreme_logits(rows, logit, probability):
    scored_df = constant_model(logit).model.score(rows.where(is_complete()))
    assert scored_df.select("probability").distinct().collect() == [(probability,)]


def test_interrupted_save_preserves_previous_model(spark, tmp_path, monkeypatch):
    def crash_during_save():
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            inject_write_failure(patch, "saved_linear_model")
            save_model(folder, constant_model(9.0))

    folder = Folder(spark, str(tmp_path))
    crash_during_save()
    with pytest.raises(EmptyModelError):
        load_serving_model(folder, LinearModel)
    for logit in (1.0, 2.0):
        save_model(folder, constant_model(logit))
        crash_during_save()
        assert load_model(folder).model == constant_model(logit).model


def test_registry_serves_latest_complete_promotion(spark, tmp_path):
    registry = ModelRegistry(Folder(spark, str(tmp_path)))
    first_version, second_version = (
        registry.add(constant_model(logit)) for logit in (1.0, 2.0)
    )
    assert registry.in_service() is None
    registry.promote(first_version)
    (tmp_path / "promotions/000002.json").write_text('{"version": "0')
    assert load_serving_model(registry.folder).model == constant_model(1.0).model
    registry.promote(second_version)
    assert load_serving_model(registry.folder).model == constant_model(2.0).model


def test_job_error_reports_required_model_family(spark, odd_dir, tmp_path):
    save_model(Folder(spark, str(tmp_path)), load_serving_model(Folder(spark, odd_dir)))
    with pytest.raises(HoldfastError, match="needs a linear model"):
        linear_risk_drivers(spark, odd_dir, model_dir=tmp_path)


def test_predict_customer_uses_country_from_payload(spark, odd_dir):
    for country in ("France", "Germany"):
        probability = expected_forest_prediction(
            {**VALID_CUSTOMER, "geography_germany": country == "Germany"}
        )
        result = predict_customer(
            spark, odd_dir, {**VALID_PAYLOAD, "Geography": country, "Remark": "ignored"}
        )
        assert (result["churn_probability"], result["churn_prediction"]) == (
            round(probability, 4),
            probability > 0.5,
        )
    assert (result["risk_tier"], result["outcome"]) == ("medium", "Likely to churn")
    with pytest.raises(HoldfastError, match="missing_key"):
        predict_customer(spark, odd_dir, {"Age": 41})
    with pytest.raises(HoldfastError, match="bad_value"):
        predict_customer(
            spark, odd_dir, {**VALID_PAYLOAD, "Balance": 1e308, "EstimatedSalary": -0.9}
        )


def test_unscored_payloads_are_quarantined_with_raw_text(spark, odd_dir, tmp_path):
    predict_from_payloads(spark, odd_dir, tmp_path)
    raw_payloads = (
        query_duckdb(odd_dir, "FROM score_payloads")
        .to_pandas()
        .set_index("payload_id")
        .payload
    )
    scores, quarantined = (
        read_parquet_output(tmp_path / name).to_pandas()
        for name in ("scores", "quarantined_payloads")
    )
    assert sorted([*scores.payload_id, *quarantined.payload_id]) == sorted(
        raw_payloads.index
    )
    assert scores.churn_probability.between(0, 1).all()
    assert set(quarantined.status) == {"malformed", "missing_key", "bad_value"}
    assert quarantined.payload.tolist() == raw_payloads[quarantined.payload_id].tolist()


def test_assessments_are_written_with_model_inputs(spark, tmp_path):
    answers = {"has_cr_card": "Yes", "is_active_member": "yes"}
    request = {
        **VALID_CUSTOMER,
        **answers,
        "request_id": 1,
        "submitted_at": START,
        "received_at": START,
    }
    data_dir = write_tables(
        tmp_path, form_requests=[request, request], saved_forest_nodes=FOREST
    )
    assess_form_requests(spark, data_dir, tmp_path / "out")
    [inputs] = (
        read_parquet_output(tmp_path / "out/assessments").select(INPUTS).to_pylist()
    )
    assert inputs == {name: VALID_CUSTOMER[name] for name in INPUTS}


def test_outreach_list_scales_with_budget(spark, odd_dir):
    full_list, top_quarter = (
        retention_outreach_list(spark, odd_dir, budget_share=share)
        .orderBy("priority")
        .collect()
        for share in (1, 0.25)
    )
    assert top_quarter == full_list[: math.ceil(len(full_list) / 4)]


def test_feature_table_is_aligned_to_model_features(spark, tmp_path):
    build_feature_table(
        spark,
        write_tables(tmp_path, churn_records=[{**VALID_CUSTOMER, "row_no": 1}]),
        tmp_path,
    )
    terms = [Term("age", 39.0, 2.0, 1.0), Term("geography_peru", 0.5, 0.5, 1.0)]
    save_model(
        Folder(spark, str(tmp_path / "model")),
        SavedModel(LinearModel(terms, ["age", "geography_peru"])),
    )
    assert score_feature_table(spark, tmp_path, tmp_path / "model").collect() == [
        (1, 0.5, 0, "medium")
    ]


def test_what_if_curves_rescore_every_customer_in_every_scenario(
    spark, odd_dir, empty_dir
):
    retained_sql = f"FROM {features(LATEST_RECORDS, 'exited')} WHERE exited = 0 AND {HAS_COMPLETE_FEATURES}"
    customers = query_duckdb(odd_dir, retained_sql).to_pylist()
    was_high_risk = (
        np.round([expected_forest_prediction(row) for row in customers], 4) >= 0.6
    )
    curves = what_if_risk_curves(spark, odd_dir).collect()
    assert len(curves) == 121 and any(row.n_left_high for row in curves)
    for column, value, *metrics in curves:
        overrides = (
            {column: int(value)}
            if value.isdigit()
            else {f"{column}_germany": value == "Germany"}
        )
        risks = np.round(
            [expected_forest_prediction(row | overrides) for row in customers], 4
        )
        expected = [
            len(customers),
            risks.mean(),
            sum(risks >= 0.6),
            sum(was_high_risk & (risks < 0.6)),
        ]
        assert metrics == pytest.approx(expected)
    assert what_if_risk_curves(spark, empty_dir).isEmpty()

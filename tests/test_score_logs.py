import numpy as np
import pytest

from holdfast.plans.evaluation import model_metrics
from holdfast.plans.score_logs import calibrate_probabilities, label_served_scores
from tests.odd_data import VALID_CUSTOMER, FOREST, START, at
from tests.support import query_duckdb, to_pandas, write_tables


def brute_force_isotonic_fit(labelled_scores):
    """Return the distinct scores and their isotonic fit, using the max-min formula over interval means."""
    score_totals = labelled_scores.groupby("probability").exited.agg(["sum", "count"])
    cum_churned, cum_count = (
        np.append(0, score_totals[column].cumsum()) for column in score_totals
    )
    fitted = np.zeros(len(score_totals))
    for start in range(len(score_totals)):
        means = (cum_churned[start + 1 :] - cum_churned[start]) / (
            cum_count[start + 1 :] - cum_count[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return score_totals.index, fitted


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir", "empty_dir"])
def test_calibration_matches_isotonic_regression(spark, request, as_if_large, tables):
    data_dir = request.getfixturevalue(tables)
    actual = (
        to_pandas(calibrate_probabilities(spark, data_dir))
        .set_index("score_id")
        .calibrated_probability
    )
    scores = query_duckdb(
        data_dir, "FROM past_scores WHERE probability BETWEEN 0 AND 1"
    ).to_pandas()
    assert sorted(actual.index) == sorted(scores.score_id)
    for _, model_scores in scores.groupby("model_name"):
        labelled_scores = model_scores[model_scores.exited.isin([0, 1])]
        expected = (
            np.interp(
                model_scores.probability, *brute_force_isotonic_fit(labelled_scores)
            )
            if len(labelled_scores)
            else np.nan
        )
        np.testing.assert_allclose(actual[model_scores.score_id], expected, atol=1e-9)


def test_saved_calibration_applies_to_new_scores(spark, tmp_path):
    def write_score_log(name, rows):
        return write_tables(
            tmp_path / name,
            past_scores=[(i, "m", 1, START, *row) for i, row in enumerate(rows)],
        )

    calibrate_probabilities(
        spark,
        write_score_log("known", [(0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)]),
        tmp_path,
    )
    new_scores_dir = write_score_log(
        "later", [(probability, None) for probability in (-0.0, 0.3, 0.5, 0.75, 1.0)]
    )
    calibrated = sorted(
        calibrate_probabilities(
            spark, new_scores_dir, calibration_dir=tmp_path
        ).collect()
    )
    assert [row.calibrated_probability for row in calibrated] == pytest.approx(
        [0, 0.25, 0.5, 0.875, 1]
    )


def test_requests_are_labelled_with_next_outcome_and_log_can_be_evaluated(
    spark, tmp_path
):
    form = {**VALID_CUSTOMER, "has_cr_card": "Yes", "is_active_member": "No"}
    submissions = [(1, 0), (1, 2), (1, 5), (2, 0), (None, 0)]
    requests = [
        {
            **form,
            "request_id": request_id,
            "customer_id": customer_id,
            "submitted_at": at(hour),
        }
        for request_id, (customer_id, hour) in enumerate(submissions)
    ]
    change_events = [
        (1, True, None),
        (2, False, 0),
        (2, False, 1),
        (3, False, 9),
        (5, False, 0),
    ]
    updates = [
        {
            "update_id": update_id,
            "customer_id": 1,
            "changed_at": at(hour),
            "is_deleted": is_deleted,
            "exited": exited,
        }
        for update_id, (hour, is_deleted, exited) in enumerate(change_events)
    ]
    data_dir = write_tables(
        tmp_path,
        form_requests=2 * requests,
        record_updates=updates,
        saved_forest_nodes=FOREST,
    )
    score_log = sorted(label_served_scores(spark, data_dir, tmp_path / "log").collect())
    assert [(row.update_id, row.exited) for row in score_log] == [
        (2, 1),
        (4, 0),
        *[(None, None)] * 3,
    ]
    assert model_metrics(spark, tmp_path / "log").select(
        "n_cases", "roc_auc"
    ).collect() == [(2, 0.5)]

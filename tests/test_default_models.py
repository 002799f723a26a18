"""Tests for model jobs with default settings. Fitted models are cached by learner and training data across tests."""

import pytest
from pyspark.sql.functions import bit_xor, xxhash64
from holdfast.models.learners import Boosting, Forest, Tree
from holdfast.plans.end_to_end import churn_end_to_end
from holdfast.plans.updates import rescore_changed_customers
from tests.support import query_duckdb, to_pandas

MIN_AUC = {
    "logistic_regression": 0.72,
    "decision_tree": 0.6,
    "random_forest": 0.8,
    "boosted_trees": 0.78,
}


@pytest.fixture(scope="module", autouse=True)
def shared_fits():
    model_cache = {}

    def memoize(fit):
        def cached_fit(learner, data):
            key = (
                learner,
                data.rows.agg(
                    bit_xor(xxhash64(data.key, "exited", *data.features))
                ).first()[0],
            )
            if key not in model_cache:
                model_cache[key] = fit(learner, data)
            return model_cache[key]

        return cached_fit

    with pytest.MonkeyPatch.context() as patch:
        for learner_cls in (Tree, Forest, Boosting):
            patch.setattr(learner_cls, "fit", memoize(learner_cls.fit))
        yield


def join_requests(scores, data_dir: str):
    requests = query_duckdb(
        data_dir, "SELECT DISTINCT request_id, age, geography FROM form_requests"
    ).to_pandas()
    return requests.merge(to_pandas(scores), validate="one_to_one")


def test_end_to_end_predicts_higher_churn_for_middle_aged_customers(spark, medium_dir):
    scores = join_requests(churn_end_to_end(spark, medium_dir), medium_dir)
    older_mean, younger_mean = (
        scores.churn_probability[scores.age.between(*ages)].mean()
        for ages in ((46, 60), (19, 30))
    )
    assert older_mean - younger_mean >= 0.15

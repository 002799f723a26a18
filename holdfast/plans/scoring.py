"""Jobs that score customers with saved models and explain the predictions.

Models are loaded from ``data_dir`` by default. Set ``model_dir`` to load them from a training job's output directory
or a model registry instead.
"""

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from holdfast.errors import HoldfastError
from holdfast.functions.risk import (
    HIGH_RISK,
    assessment_columns,
    display_columns,
    predicts_churn,
    risk_tier,
    round_probability,
)
from holdfast.models.forest import ForestModel
from holdfast.models.linear import LinearModel, sigmoid
from holdfast.models.shapley import shapley_values
from holdfast.models.store import SavedModel, load_serving_model
from holdfast.operators.copies import deduplicate_by_key
from holdfast.operators.customers import latest_records
from holdfast.operators.features import (
    align_columns,
    convert_form_inputs,
    select_trainable_rows,
)
from holdfast.operators.metrics import (
    CELLS,
    METRICS,
    metrics_by_model,
    top_feature_importances,
)
from holdfast.operators.payloads import prepare_scoring_inputs
from holdfast.operators.reshape import add_missing_rows
from holdfast.operators.thresholds import select_top_fraction
from holdfast.operators.what_if import (
    FORM_CHOICES,
    expand_scenarios,
    with_scenario_labels,
)
from holdfast.runtime import cached, checkpointed, repartition_small_scan
from holdfast.schema import CUSTOMER_KEY, INPUTS, LABEL, TEXT_INPUTS
from holdfast.sources.feature_store import FeatureStore
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_payloads, read_table, create_small_df

_SCORE_COLUMNS = ("churn_probability", "churn_prediction", "risk_tier")


def _read_latest_customers(
    spark: SparkSession, data_dir: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the model inputs and ``extra_columns`` from each customer's latest record."""
    return latest_records(
        read_table(spark, data_dir, "churn_records").select(
            CUSTOMER_KEY, "row_no", *INPUTS, *extra_columns
        )
    )


def score_json_payloads(saved_model: SavedModel, payloads: DataFrame) -> DataFrame:
    """Add ``status`` and the score columns to a DataFrame with a JSON ``payload`` column."""
    passthrough_columns = [*payloads.columns, "status"]
    return saved_model.assess(
        prepare_scoring_inputs(payloads, payloads.columns), passthrough_columns
    ).select(*passthrough_columns, *_SCORE_COLUMNS, "outcome")


def predict_customer(
    spark: SparkSession, model_dir: str, fields: Mapping[str, object]
) -> dict:
    """Score one customer using the batch scoring logic. ``fields`` is keyed by source names such as ``CreditScore``."""
    payload = create_small_df(spark, [(json.dumps(dict(fields)),)], "payload string")
    scored = score_json_payloads(load_serving_model(Folder(spark, model_dir)), payload)
    result = scored.withColumns(display_columns()).drop("payload").first().asDict()
    if (status := result.pop("status")) != "scored":
        raise HoldfastError(f"cannot score this customer: {status}")
    return result


def predict_from_payloads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score JSON payloads from upstream systems and report the reason for any that cannot be scored.

    Writes scored payloads to ``scores`` and rejected payloads, with their status, to ``quarantined_payloads``.
    """
    metadata_columns = ["payload_id", CUSTOMER_KEY, "status"]
    score_columns = ["churn_probability", "churn_prediction"]
    assessed = score_json_payloads(
        load_serving_model(Folder(spark, model_dir or data_dir)),
        read_payloads(spark, data_dir),
    )
    is_scored = col("status") == "scored"
    with cached(
        assessed.select(
            *metadata_columns,
            *score_columns,
            when(~is_scored, col("payload")).alias("payload"),
        )
    ) as results:
        scores, quarantined = Folder.for_output(
            spark, out_dir, "payload-scores"
        ).write_tables(
            {
                "scores": results.filter(is_scored).select(
                    *metadata_columns, *score_columns
                ),
                "quarantined_payloads": results.filter(~is_scored).select(
                    *metadata_columns, "payload"
                ),
            }
        )
    return scores.unionByName(quarantined.drop("payload"), allowMissingColumns=True)


def assess_form_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each form request's churn probability, risk tier and predicted outcome for the retention team.

    Writes ``assessments``, which also includes the recommended action for the tier and the model inputs.
    """
    key_columns = ["request_id", CUSTOMER_KEY]
    requests = deduplicate_by_key(
        convert_form_inputs(read_table(spark, data_dir, "form_requests")), "request_id"
    )
    scored = load_serving_model(Folder(spark, model_dir or data_dir)).assess(
        requests, [*key_columns, *TEXT_INPUTS]
    )
    stored = Folder.for_output(spark, out_dir, "assessments").write_table(
        "assessments",
        scored.selectExpr(
            *key_columns, *INPUTS, *_SCORE_COLUMNS, "outcome"
        ).withColumns(display_columns()),
    )
    return stored.select(*key_columns, "churn_probability", "risk_tier", "outcome")


def score_customer_book(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every customer's latest record with the saved linear model and overwrite ``customer_scores``."""
    saved_model = load_serving_model(Folder(spark, model_dir or data_dir), LinearModel)
    logit = col("logit")
    scores = (
        saved_model.features(
            _read_latest_customers(spark, data_dir), [CUSTOMER_KEY, "row_no"]
        )
        .withColumn("logit", saved_model.as_family(LinearModel).logit())
        .withColumns(
            {
                **assessment_columns(sigmoid(logit)),
                "churn_prediction": (logit > 0).cast("int"),
            }
        )
        .select(CUSTOMER_KEY, "row_no", *_SCORE_COLUMNS)
    )
    return Folder.for_output(spark, out_dir, "customer-scores").write_table(
        "customer_scores", scores
    )


def score_feature_table(
    spark: SparkSession, features_dir: str, model_dir: str
) -> DataFrame:
    """Score a stored feature table with a model of any family, even one trained on a different feature set.

    Missing features are filled with 0, and features that the model does not use are dropped.
    """
    model = load_serving_model(Folder(spark, model_dir)).model
    aligned = align_columns(
        FeatureStore(Folder(spark, features_dir)).read(),
        model.features,
        keep=["row_no"],
    )
    return (
        model.score(aligned)
        .withColumns(assessment_columns(col("probability")))
        .select("row_no", *_SCORE_COLUMNS)
    )


def _load_saved_models(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> list[SavedModel]:
    if model_dir:
        return [load_serving_model(Folder(spark, model_dir))]
    return [
        SavedModel(model_class.load(Folder(spark, data_dir)))
        for model_class in (LinearModel, ForestModel)
    ]


def backtest_saved_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Evaluate both saved models, or the one in ``model_dir``, on all usable records and write ``metrics``.

    ROC-AUC is computed on the displayed probabilities, which are rounded to four decimal places.
    """
    saved_models = _load_saved_models(spark, data_dir, model_dir)
    scored = select_trainable_rows(
        saved_models[0].features(
            read_table(spark, data_dir, "churn_records"), ["row_no", LABEL]
        )
    )
    models = [saved_model.model for saved_model in saved_models]
    for model in models:
        scored = model.score(scored).withColumnRenamed("probability", model.kind)
    model_names = [model.kind for model in models]
    long_scores = scored.unpivot(LABEL, model_names, "model_name", "probability")
    raw_probability = col("probability")
    predictions = long_scores.withColumns(
        {
            "predicted": predicts_churn(raw_probability),
            "probability": round_probability(raw_probability),
        }
    )
    metrics = metrics_by_model(predictions, model_names, col("predicted")).select(
        "model_name", *CELLS, *METRICS
    )
    return Folder.for_output(spark, out_dir, "backtest").write_table("metrics", metrics)


def retention_outreach_list(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    budget_share: float = 0.1,
) -> DataFrame:
    """Rank retained customers by churn probability and select the top ``budget_share`` fraction for outreach.

    Writes ``outreach_list``.
    """
    contact_columns = ["surname", "geography", "balance"]
    retained = _read_latest_customers(spark, data_dir, ["surname", LABEL]).filter(
        col(LABEL) == 0
    )
    scored = load_serving_model(Folder(spark, model_dir or data_dir)).assess(
        retained, [CUSTOMER_KEY, "surname", "geography"]
    )
    candidates = scored.filter(col("probability").isNotNull()).select(
        CUSTOMER_KEY, *contact_columns, "churn_probability"
    )
    outreach_list = select_top_fraction(
        checkpointed(candidates), "churn_probability", CUSTOMER_KEY, budget_share
    ).select(
        CUSTOMER_KEY,
        "priority",
        *contact_columns,
        "churn_probability",
        risk_tier(col("churn_probability")).alias("risk_tier"),
    )
    return Folder.for_output(spark, out_dir, "outreach").write_table(
        "outreach_list", outreach_list
    )


def saved_model_importance(
    spark: SparkSession, data_dir: str, top: int = 10, model_dir: str | None = None
) -> DataFrame:
    """Return each saved model's top features by absolute coefficient (linear) or Gini importance (forest)."""
    importances = [
        saved_model.model.importances(spark).withColumn(
            "model_name", lit(saved_model.model.kind)
        )
        for saved_model in _load_saved_models(spark, data_dir, model_dir)
    ]
    return top_feature_importances(
        reduce(DataFrame.union, importances), top, ["model_name"]
    )


def model_importance(
    spark: SparkSession, model_dir: str, top: int = 10, ascending: bool = False
) -> DataFrame:
    """Return the top feature importances for a trained model of any family, using only ``model_dir``.

    The most important feature comes first. Set ``ascending`` to reverse the order for a horizontal bar chart.
    """
    model = load_serving_model(Folder(spark, model_dir)).model
    importances = add_missing_rows(
        model.importances(spark), "feature", model.features
    ).fillna(0.0)
    return top_feature_importances(importances, top).orderBy(
        "importance_rank", ascending=not ascending
    )


def linear_risk_drivers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, top: int = 3
) -> DataFrame:
    """Return each customer's largest positive feature contributions to the saved linear model's score."""
    saved_model = load_serving_model(Folder(spark, model_dir or data_dir), LinearModel)
    features = saved_model.features(
        _read_latest_customers(spark, data_dir), [CUSTOMER_KEY]
    )
    ranked = saved_model.as_family(LinearModel).top_contributions(
        features, [CUSTOMER_KEY], top
    )
    return ranked.withColumnRenamed("rank", "driver_rank")


def forest_shapley_values(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    min_probability: float = HIGH_RISK,
) -> DataFrame:
    """Compute exact Shapley values for the forest's predicted probability for each high-risk customer."""
    saved_model = load_serving_model(Folder(spark, model_dir or data_dir))
    high_risk = saved_model.assess(
        _read_latest_customers(spark, data_dir), [CUSTOMER_KEY]
    ).filter(col("churn_probability") >= min_probability)
    return shapley_values(saved_model.as_family(ForestModel), high_risk, [CUSTOMER_KEY])


def what_if_risk_curves(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    choices: Mapping[str, Sequence] = FORM_CHOICES,
) -> DataFrame:
    """Compute partial dependence curves by setting one field at a time to the same value for all retained customers.

    ``n_left_high`` counts the customers who would move out of the high-risk tier in each scenario.
    """
    saved_model = load_serving_model(Folder(spark, model_dir or data_dir))
    is_high_risk = col("churn_probability") >= HIGH_RISK
    baseline = saved_model.assess(
        _read_latest_customers(spark, data_dir, [LABEL]).filter(col(LABEL) == 0),
        [CUSTOMER_KEY, *TEXT_INPUTS],
    )
    scorable = baseline.filter(col("probability").isNotNull()).select(
        CUSTOMER_KEY, *INPUTS, is_high_risk.alias("was_high")
    )
    scenarios = expand_scenarios(
        repartition_small_scan(checkpointed(scorable), [CUSTOMER_KEY]), choices
    )
    curves = (
        saved_model.assess(scenarios, ["setting_no", "was_high"])
        .groupBy("setting_no")
        .agg(
            count("*").alias("n_customers"),
            avg("churn_probability").alias("mean_probability"),
            count_if(is_high_risk).alias("n_high"),
            count_if(col("was_high") & ~is_high_risk).alias("n_left_high"),
        )
    )
    return with_scenario_labels(curves, choices)

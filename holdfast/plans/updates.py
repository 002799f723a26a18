"""Jobs that incrementally apply upserts and deletes to the stored customer tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from holdfast.errors import HoldfastError
from holdfast.functions.risk import assessment_columns
from holdfast.models.learners import Model
from holdfast.models.linear import LinearModel
from holdfast.models.store import SavedModel, load_serving_model
from holdfast.operators.customers import (
    STATE_METADATA_COLUMNS,
    extract_states,
    update_states,
)
from holdfast.runtime import checkpointed, run_concurrently
from holdfast.schema import CUSTOMER_KEY, INPUTS, STATE_COLUMNS
from holdfast.sources.customer_table import CustomerTable
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table


def merge_record_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge upserts and deletes into the ``customers`` table and return the non-deleted customers.

    The first run initializes the table from the extract. Handles late, duplicate and out-of-order updates.
    """
    table = CustomerTable(Folder.for_output(spark, out_dir, "customers") / "customers")
    table.initialize(extract_states(read_table(spark, data_dir, "churn_records")))
    table.merge(update_states(read_table(spark, data_dir, "record_updates")))
    return table.current().select(CUSTOMER_KEY, "origin", "changed_at", *STATE_COLUMNS)


def _score_customers(model: Model, features: DataFrame) -> DataFrame:
    scored = model.score(features).withColumns(assessment_columns(col("probability")))
    return scored.select(*STATE_METADATA_COLUMNS, "churn_probability", "risk_tier")


def _prefix_score_columns(scores: DataFrame, prefix: str) -> DataFrame:
    not_deleted = ~col("is_deleted")
    return scores.select(
        CUSTOMER_KEY,
        when(not_deleted, col("churn_probability")).alias(f"{prefix}_probability"),
        when(not_deleted, col("risk_tier")).alias(f"{prefix}_tier"),
    )


def _pin_model(saved_model: SavedModel, output_folder: Folder) -> None:
    """Record which model produced the scores in ``output_folder``, raising if a different model is already pinned."""
    model_id = [saved_model.model.kind, saved_model.model.digest()]
    pinned_id = output_folder.read_json("scored_with.json")
    if pinned_id is None:
        output_folder.write_json("scored_with.json", model_id)
    elif pinned_id != model_id:
        raise HoldfastError(
            f"the scores in {output_folder.path} come from another model; rebuild them in a new folder"
        )


def rescore_changed_customers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Refresh the stored features and scores for changed customers only, and report their risk tier transitions.

    The first run initializes ``customer_features`` and ``customer_scores`` from the extract, which is also the
    baseline for ``old_tier``. Uses the model in ``model_dir`` if set, otherwise the linear model in ``data_dir``.
    """
    saved_model = load_serving_model(Folder(spark, model_dir or data_dir), LinearModel)
    records = read_table(spark, data_dir, "churn_records")
    updates = read_table(spark, data_dir, "record_updates")
    output_folder = Folder.for_output(spark, out_dir, "rescoring")
    _pin_model(saved_model, output_folder)
    feature_table = CustomerTable(output_folder / "customer_features")
    score_table = CustomerTable(output_folder / "customer_scores")
    feature_table.initialize(
        saved_model.features(extract_states(records, INPUTS), STATE_METADATA_COLUMNS)
    )
    score_table.initialize(_score_customers(saved_model.model, feature_table.initial()))

    changed_features = checkpointed(
        saved_model.features(update_states(updates, INPUTS), STATE_METADATA_COLUMNS)
    )
    rescored = _score_customers(saved_model.model, changed_features)
    run_concurrently(
        spark,
        [
            partial(feature_table.merge, changed_features),
            partial(score_table.merge, rescored),
        ],
    )

    transitions = (
        _prefix_score_columns(rescored, "new")
        .join(_prefix_score_columns(score_table.initial(), "old"), CUSTOMER_KEY, "left")
        .fillna("absent")
    )
    tier_changed = (col("old_tier") != col("new_tier")).alias("tier_changed")
    return transitions.select(
        CUSTOMER_KEY,
        "old_probability",
        "new_probability",
        "old_tier",
        "new_tier",
        tier_changed,
    )

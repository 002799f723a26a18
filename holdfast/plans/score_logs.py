"""Jobs that build the labelled score log for evaluation and calibrate its probabilities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.functions.features import is_labelled
from holdfast.models.store import load_serving_model
from holdfast.operators.calibration import calibrate, fit_calibration
from holdfast.operators.copies import latest_per_key, deduplicate_by_key
from holdfast.operators.features import convert_form_inputs
from holdfast.operators.metrics import filter_evaluable, has_probability
from holdfast.operators.next_events import join_next_event
from holdfast.runtime import checkpointed
from holdfast.schema import CUSTOMER_KEY, LABEL
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table

CALIBRATION = "calibration"


def label_served_scores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each form request and label it with the customer's first outcome observed after the request.

    Writes the log as ``past_scores``, so ``out_dir`` can be used as ``data_dir`` for the evaluation jobs.
    """
    saved_model = load_serving_model(Folder(spark, model_dir or data_dir))
    requests = convert_form_inputs(
        read_table(spark, data_dir, "form_requests")
    ).withColumnRenamed("submitted_at", "scored_at")
    metadata_columns = ["request_id", CUSTOMER_KEY, "scored_at"]
    scores = saved_model.assess(requests, metadata_columns).selectExpr(
        *metadata_columns, "churn_probability AS probability"
    )
    scores = checkpointed(
        deduplicate_by_key(scores.filter(has_probability()), "request_id")
    )

    updates = read_table(spark, data_dir, "record_updates").filter(
        is_labelled() & ~col("is_deleted")
    )
    observations = updates.selectExpr(
        CUSTOMER_KEY, "update_id", "changed_at AS observed_at", LABEL
    )
    observations = latest_per_key(
        observations, [CUSTOMER_KEY, "observed_at"], ["update_id"]
    )
    labelled = join_next_event(
        scores, observations, CUSTOMER_KEY, "scored_at", "observed_at"
    )
    score_log = labelled.withColumns(
        {"score_id": col("request_id"), "model_name": lit(saved_model.model.kind)}
    )
    stored = Folder.for_output(spark, out_dir, "score-log").write_table(
        "past_scores.parquet", score_log
    )
    return stored.select(*labelled.columns)


def calibrate_probabilities(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calibration_dir: str | None = None,
) -> DataFrame:
    """Calibrate each model's scores to observed churn rates, since class weighting overstates risk.

    Writes ``calibration`` and ``calibrated_scores``. If ``calibration_dir`` is set to a previous run's ``out_dir``,
    applies the calibration saved there instead of fitting a new one.
    """
    output_folder = Folder.for_output(spark, out_dir, "calibration")
    scores = read_table(spark, data_dir, "past_scores")
    if calibration_dir:
        calibration_bins = Folder(spark, calibration_dir).read_table(CALIBRATION)
    else:
        calibration_bins = output_folder.write_table(
            CALIBRATION, fit_calibration(filter_evaluable(scores))
        )
    valid_scores = scores.filter(has_probability()).select(
        "score_id", "model_name", "probability"
    )
    return output_folder.write_table(
        "calibrated_scores", calibrate(valid_scores, calibration_bins)
    )

"""Feature engineering jobs for training and scoring, and training-serving drift monitoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.features import MODEL_FEATURES, STANDARD_LEVELS, is_complete
from holdfast.functions.utc import utc_month
from holdfast.models.linear import LinearModel
from holdfast.operators.copies import deduplicate_by_key
from holdfast.operators.drift import feature_shift, population_stability
from holdfast.operators.encoding import (
    CATEGORIES,
    collect_levels,
    encode,
    feature_list,
    fit_levels,
)
from holdfast.operators.features import (
    feature_table,
    convert_form_inputs,
    select_features,
    select_trainable_rows,
)
from holdfast.operators.payloads import align_features
from holdfast.runtime import checkpointed
from holdfast.schema import CONTINUOUS_INPUTS, TEXT_INPUTS
from holdfast.sources.csv_files import write_csv
from holdfast.sources.feature_store import FeatureStore
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_payloads, read_table


def read_usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the extract and return the feature rows that are valid for training."""
    return select_trainable_rows(
        feature_table(read_table(spark, data_dir, "churn_records"))
    )


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_levels: bool = False,
) -> DataFrame:
    """Compute the model features for every record and store them with the label.

    With ``learn_levels``, one-hot encoding uses the category levels found in the extract instead of the standard
    ones. Writes ``features`` and ``feature_list.json``.
    """
    records = read_table(spark, data_dir, "churn_records")
    levels = collect_levels(fit_levels(records)) if learn_levels else STANDARD_LEVELS
    return FeatureStore(Folder.for_output(spark, out_dir, "features")).write(
        feature_table(records, levels), levels
    )


def export_feature_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature table to ``features_csv`` for tools that don't read Parquet, and return the exported rows."""
    features = feature_table(read_table(spark, data_dir, "churn_records"))
    return write_csv(
        Folder.for_output(spark, out_dir, "feature-export"), "features_csv", features
    )


def fit_category_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Fit category levels on the extract and map them to one-hot indicator features.

    Writes ``levels`` and the ordered ``feature_list``.
    """
    out = Folder.for_output(spark, out_dir, "levels")
    levels = out.write_table(
        "levels", fit_levels(read_table(spark, data_dir, "churn_records"), columns)
    )
    out.write_table("feature_list", feature_list(levels))
    return levels


def encode_with_fitted_levels(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    columns: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """One-hot encode form requests with levels fitted on the extract, so encoding is consistent across batches.

    Writes the ``fit_category_levels`` outputs and ``encoded_requests``, whose ``indicators`` are named in the
    feature list.
    """
    out = Folder.for_output(spark, out_dir, "encoding")
    levels = fit_category_levels(spark, data_dir, out.path, columns)
    requests = convert_form_inputs(read_table(spark, data_dir, "form_requests"))
    encoder_inputs = requests.select(
        *[name for name in requests.columns if name in ("request_id", "age", *columns)]
    )
    encoded = out.write_table(
        "encoded_requests", encode(encoder_inputs.distinct(), levels, columns)
    )
    return encoded.select("request_id", "active_indicators", "n_unseen")


def align_payload_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align JSON payloads with the saved linear model's features, returning one row per payload and feature.

    A feature whose input wasn't sent, or that no longer exists, is filled with 0 and marked ``was_filled``.
    """
    scaler = LinearModel.load(Folder(spark, data_dir)).scaler()
    return align_features(read_payloads(spark, data_dir), ["payload_id"], scaler)


def input_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each month's request inputs against the extract."""
    columns = [*CONTINUOUS_INPUTS, *TEXT_INPUTS]
    records = (
        read_table(spark, data_dir, "churn_records")
        .select("row_no", *columns)
        .distinct()
    )
    month = utc_month(col("submitted_at")).alias("month_start")
    requests = (
        read_table(spark, data_dir, "form_requests")
        .select("request_id", month, *columns)
        .distinct()
    )
    drift = population_stability(
        checkpointed(records), requests, "month_start", CONTINUOUS_INPUTS, TEXT_INPUTS
    )
    return drift.withColumnRenamed("n", "n_requests")


def train_serve_feature_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's mean shift from training to serving, in training standard deviations."""
    requests = select_features(
        convert_form_inputs(read_table(spark, data_dir, "form_requests")),
        ["request_id"],
    )
    serving_features = deduplicate_by_key(requests.filter(is_complete()), "request_id")
    return feature_shift(
        read_usable_records(spark, data_dir), serving_features, MODEL_FEATURES
    )

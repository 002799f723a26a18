"""Model evaluation jobs based on historical scores and observed outcomes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    left,
    lit,
    md5,
    regexp_replace,
    when,
)

from holdfast.functions.utc import utc_month
from holdfast.operators.auc_bounds import bootstrap_auc, sketched_auc
from holdfast.operators.customers import latest_records
from holdfast.operators.joins import lookup_join
from holdfast.operators.metrics import (
    METRICS,
    binary_metrics,
    class_report,
    unpivot_confusion_counts,
    confusion_counts,
    filter_evaluable,
    summarize_risk_tiers,
    with_auc_rank,
    with_previous_month_auc,
)
from holdfast.operators.report_text import report_lines, report_page
from holdfast.operators.reshape import unpivot_columns
from holdfast.operators.thresholds import (
    MISS_COSTS,
    budget_thresholds,
    min_cost_thresholds,
    roc_points,
    sweep_thresholds,
)
from holdfast.schema import CUSTOMER_KEY, LABEL, SEED, TEXT_INPUTS
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table

BY_MODEL = ["model_name"]
UNKNOWN_SEGMENT = "(unknown)"


def _read_evaluation_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_evaluable(read_table(spark, data_dir, "past_scores"))


def _sanitize_folder_name(name: Column) -> Column:
    """Return the name if it is safe on all file systems; otherwise sanitize it and add a hash to avoid collisions."""
    sanitized = left(regexp_replace(name, "[^A-Za-z0-9_-]", "_"), lit(64))
    return when(name.rlike(r"\A[a-z0-9_-]{1,64}\z"), name).otherwise(
        concat_ws(".", sanitized, md5(name))
    )


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's score distribution and observed churn by risk tier."""
    return summarize_risk_tiers(read_table(spark, data_dir, "past_scores"), BY_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's cases by actual and predicted outcome."""
    return unpivot_confusion_counts(
        confusion_counts(_read_evaluation_cases(spark, data_dir), BY_MODEL), BY_MODEL
    )


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by exact ROC-AUC and report their accuracy, precision, recall and F1."""
    metrics = binary_metrics(_read_evaluation_cases(spark, data_dir), BY_MODEL)
    return with_auc_rank(metrics.select(*BY_MODEL, "n_cases", *METRICS))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus accuracy, macro and weighted averages."""
    return class_report(
        confusion_counts(_read_evaluation_cases(spark, data_dir), BY_MODEL), BY_MODEL
    )


def model_report_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a plain-text evaluation report for each model and return the report lines.

    Writes ``metrics``, and one file in ``reports/model=<name>`` per model.
    """
    out = Folder.for_output(spark, out_dir, "model-reports")
    metrics = out.write_table(
        "metrics", binary_metrics(_read_evaluation_cases(spark, data_dir), BY_MODEL)
    )
    reports = metrics.select(
        _sanitize_folder_name(col("model_name")).alias("model"),
        report_page().alias("page"),
    )
    writer = reports.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("model").text(out.path_of("reports"))
    return report_lines(metrics, BY_MODEL)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, using every distinct score as a threshold."""
    return roc_points(_read_evaluation_cases(spark, data_dir), BY_MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at decision thresholds from 5% to 95%, and flag the one with the best F1."""
    return sweep_thresholds(_read_evaluation_cases(spark, data_dir), BY_MODEL)


def retention_cost_thresholds(
    spark: SparkSession, data_dir: str, miss_costs: Sequence[int] = MISS_COSTS
) -> DataFrame:
    """Find each model's minimum-cost threshold for each false-negative to false-positive cost ratio."""
    return min_cost_thresholds(
        _read_evaluation_cases(spark, data_dir), BY_MODEL, miss_costs
    )


def campaign_budget_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's score threshold and number of churners reached at each campaign budget."""
    return budget_thresholds(
        _read_evaluation_cases(spark, data_dir), BY_MODEL, "score_id"
    )


def segment_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model by country, gender and card type to find segments where it underperforms."""
    records = read_table(spark, data_dir, "churn_records").select(
        CUSTOMER_KEY, "row_no", *TEXT_INPUTS
    )
    cases = lookup_join(
        _read_evaluation_cases(spark, data_dir),
        latest_records(records).drop("row_no"),
        [CUSTOMER_KEY],
    )
    segment_cases = unpivot_columns(
        cases, TEXT_INPUTS, "string", keep=[*BY_MODEL, LABEL, "probability"]
    ).withColumn("segment", coalesce("value", lit(UNKNOWN_SEGMENT)))
    group_cols = [*BY_MODEL, "column_name", "segment"]
    return binary_metrics(segment_cases, group_cols).select(
        *group_cols, "n_cases", "precision", "recall", "roc_auc"
    )


def monthly_metric_regressions(
    spark: SparkSession, data_dir: str, tolerance: float = 0.02
) -> DataFrame:
    """Evaluate each model by month and flag month-over-month ROC-AUC drops larger than ``tolerance``."""
    group_cols = [*BY_MODEL, "month_start"]
    cases = _read_evaluation_cases(spark, data_dir).withColumn(
        "month_start", utc_month(col("scored_at"))
    )
    churn_rate = (col("n_churned") / col("n_cases")).alias("churn_rate")
    monthly_metrics = binary_metrics(cases, group_cols).select(
        *group_cols, "n_cases", churn_rate, "roc_auc"
    )
    return with_previous_month_auc(monthly_metrics, BY_MODEL, tolerance)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds on each model's ROC-AUC in one pass, for score logs too expensive to rank exactly."""
    return sketched_auc(_read_evaluation_cases(spark, data_dir), BY_MODEL)


def bootstrap_auc_intervals(
    spark: SparkSession, data_dir: str, resamples: int = 300, seed: int = SEED
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each model's ROC-AUC to distinguish real differences from noise."""
    return bootstrap_auc(
        _read_evaluation_cases(spark, data_dir), BY_MODEL, resamples, seed=seed
    )

"""Exploratory churn analysis: segments, distributions, correlations and target leakage."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, format_string, lit

from holdfast.functions.features import (
    AGE_GROUP,
    AGE_GROUPS,
    HAS_ZERO_BALANCE,
    MODEL_FEATURES,
    is_labelled,
)
from holdfast.operators.correlation import (
    LEAK_THRESHOLD,
    correlation_matrix,
    scan_for_leaks,
)
from holdfast.operators.distributions import class_densities, class_histograms
from holdfast.operators.features import select_features
from holdfast.operators.metrics import compute_feature_aucs
from holdfast.operators.segments import (
    MAIN_SEGMENTS,
    churn_cube,
    label_crosstab,
    rank_segments,
    segment_rates,
    segment_sizes,
)
from holdfast.schema import CONTINUOUS_INPUTS, LABEL, LEAK_COLUMNS, NUMERIC_INPUTS
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table


def _read_labelled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "churn_records")
    return records.filter(is_labelled()).withColumn("age_group", expr(AGE_GROUP))


def _to_chart_points(
    df: DataFrame,
    chart: Column,
    series_col: str,
    item_col: str,
    count_col: str,
    amount_col: str,
) -> DataFrame:
    labels = [col(name).cast("string") for name in (series_col, item_col)]
    return df.select(chart, *labels, count_col, amount_col).toDF(
        "chart", "series", "item", "n", "amount"
    )


def explore_churn_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the data for the exploration charts and return all chart points in one table.

    Writes ``churn_rates``, ``correlations``, ``complaints`` and ``histograms``.
    """
    records = _read_labelled_records(spark, data_dir)
    chart_tables = {
        "churn_rates": segment_rates(records, MAIN_SEGMENTS).dropna(subset="segment"),
        "correlations": correlation_matrix(
            records, [*NUMERIC_INPUTS, *LEAK_COLUMNS, LABEL]
        ),
        "complaints": label_crosstab(records, "complain"),
        "histograms": class_histograms(records, CONTINUOUS_INPUTS),
    }
    rates, correlations, complaints, histograms = Folder.for_output(
        spark, out_dir, "exploration"
    ).write_tables(chart_tables)
    points = [
        _to_chart_points(
            rates, lit("rate"), "column_name", "segment", "n_rows", "churn_rate_pct"
        ),
        _to_chart_points(
            correlations,
            lit("correlation"),
            "feature_a",
            "feature_b",
            "n_pairs",
            "correlation",
        ),
        _to_chart_points(
            complaints, lit("complain"), "complain", LABEL, "n", "percent"
        ),
        _to_chart_points(
            histograms,
            format_string("histogram_%d", LABEL),
            "column_name",
            "bin",
            "n",
            "density",
        ),
    ]
    return reduce(DataFrame.union, points)


def segment_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each discrete attribute by churn rate and compute their lift over the overall rate."""
    segment_cols = [
        *MAIN_SEGMENTS,
        "has_cr_card",
        "tenure",
        "satisfaction_score",
        "age_group",
    ]
    return rank_segments(_read_labelled_records(spark, data_dir), segment_cols)


def engineered_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records by zero-balance flag and by age group; ages that match no group are counted under ``none``."""
    segments = read_table(spark, data_dir, "churn_records").selectExpr(
        f"string({HAS_ZERO_BALANCE}) AS has_zero_balance",
        f"coalesce({AGE_GROUP}, 'none') AS age_group",
    )
    return segment_sizes(
        segments, {"has_zero_balance": ("0", "1"), "age_group": (*AGE_GROUPS, "none")}
    )


def segment_churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a churn rate cube over country, gender, age group and activity, including all subtotals."""
    return churn_cube(
        _read_labelled_records(spark, data_dir),
        ["geography", "gender", "age_group", "is_active_member"],
    )


def class_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves of the continuous inputs, separately for retained and churned customers."""
    return class_densities(_read_labelled_records(spark, data_dir), CONTINUOUS_INPUTS)


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of all model features and the label to identify redundant features."""
    return correlation_matrix(
        select_features(_read_labelled_records(spark, data_dir), [LABEL]),
        [*MODEL_FEATURES, LABEL],
    )


def leakage_scan(
    spark: SparkSession, data_dir: str, threshold: float = LEAK_THRESHOLD
) -> DataFrame:
    """Flag numeric columns whose agreement or correlation with the label indicates target leakage."""
    return scan_for_leaks(
        _read_labelled_records(spark, data_dir),
        [*NUMERIC_INPUTS, *LEAK_COLUMNS],
        threshold,
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC-AUC of each model feature and known leakage column."""
    features = select_features(
        _read_labelled_records(spark, data_dir), [LABEL, *LEAK_COLUMNS]
    )
    return compute_feature_aucs(features, [*MODEL_FEATURES, *LEAK_COLUMNS])

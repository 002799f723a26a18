"""Data profiling jobs, both exact and sketch-based."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.features import is_labelled
from holdfast.operators.profile import profile_columns
from holdfast.operators.sketches import (
    approx_distinct,
    approx_quartiles,
    frequent_values,
)
from holdfast.schema import INPUTS, LABEL, NUMERIC_INPUTS, RECORD_TYPES
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table


def profile_raw_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Profile each column of the extract: missing values, moments and exact quartiles, or the mode for strings.

    Writes ``profile``, and the table's size and column types to ``shape.json``.
    """
    records = read_table(spark, data_dir, "churn_records")
    out = Folder.for_output(spark, out_dir, "profile")
    profile = out.write_table("profile", profile_columns(records))
    column_stats = profile.first()
    row_count = column_stats.n_present + column_stats.n_missing
    out.write_json(
        "shape.json",
        {
            "rows": row_count,
            "columns": len(records.columns),
            "types": dict(records.dtypes),
        },
    )
    return profile


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the numeric inputs for each label class in one pass, without sorting."""
    labelled = read_table(spark, data_dir, "churn_records").filter(is_labelled())
    return approx_quartiles(labelled, NUMERIC_INPUTS, [LABEL])


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish identifiers from categorical columns."""
    return approx_distinct(read_table(spark, data_dir, "churn_records"))


def approx_frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find frequent values in the form requests, such as a shared account or an unchanged default."""
    discrete_cols = [name for name in INPUTS if RECORD_TYPES[name] != "double"]
    return frequent_values(
        read_table(spark, data_dir, "form_requests"),
        ["customer_id", *discrete_cols],
        min_share,
    )

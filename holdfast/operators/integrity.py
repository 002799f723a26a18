"""Integrity checks for the customer extract: missing values, duplicates and labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
    xxhash64,
)

from holdfast.functions.features import is_complete, is_labelled
from holdfast.functions.sql_text import literal, quoted
from holdfast.operators.features import drop_non_features
from holdfast.operators.joins import lookup_join
from holdfast.operators.reshape import inline_rows, nan_as_null
from holdfast.schema import CUSTOMER_KEY, LABEL, STATE_COLUMNS


def duplicate_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count duplicates on ``columns`` as ``n``, excluding first occurrences. Nulls compare equal, and NaN is null."""
    groups = nan_as_null(df).groupBy(*columns).count()
    return groups.agg(coalesce(F.sum(col("count") - 1), lit(0)).alias("n"))


def value_shares(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``value`` of a column with its row count ``n`` and its ``share`` of the non-null rows."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(col(column).alias("value"))
        .agg(F.count("*").alias("n"))
    )
    return counts.withColumn("share", col("n") / counts.agg(F.sum("n")).scalar())


def _find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return the rows whose hash is not unique. Only these need to be shuffled in full to find exact duplicates."""
    hashed = nan_as_null(df).withColumn("_hash", xxhash64(*map(quoted, df.columns)))
    return lookup_join(
        hashed,
        hashed.groupBy("_hash").count().filter("count > 1").drop("count"),
        ["_hash"],
        "inner",
    )


def integrity_report(records: DataFrame) -> DataFrame:
    """Report missing values, duplicates, label distribution and table shape, with one row per check and subject."""
    metrics = [
        *[
            ("missing_values", name, f"count(*) - count({quoted(name)})")
            for name in records.columns
        ],
        ("row_count", "all", "count(*)"),
        ("column_count", "all", literal(len(records.columns))),
        ("kept_column_count", "all", literal(len(drop_non_features(records).columns))),
    ]
    report = nan_as_null(records).select(
        inline_rows(
            {"check_name": literal(check), "subject": literal(subject), "n": n}
            for check, subject, n in metrics
        )
    )
    duplicates = {
        "full_row_duplicates": duplicate_count(
            _find_duplicate_candidates(records), records.columns
        )
    }
    if CUSTOMER_KEY in records.columns:
        duplicates["duplicate_customer_ids"] = duplicate_count(records, [CUSTOMER_KEY])
    for check, count in duplicates.items():
        report = report.union(count.select(lit(check), lit("all"), "n"))
    label_distribution = value_shares(records, LABEL).select(
        lit("target_distribution").alias("check_name"),
        col("value").cast("string").alias("subject"),
        "n",
        "share",
    )
    return report.unionByName(label_distribution, allowMissingColumns=True)


def find_duplicate_customers(records: DataFrame) -> DataFrame:
    """Find customers with multiple rows and list the columns with conflicting values.

    Duplicate customers are found from the two identifier columns, and only their rows are compared. A column
    conflicts if its min and max differ or it is null on only some rows. These checks are partially aggregated
    before the shuffle, so a hot customer key doesn't cause a skewed task.
    """
    records_with_id = records.filter(col(CUSTOMER_KEY).isNotNull())
    duplicate_ids = (
        records_with_id.groupBy(CUSTOMER_KEY)
        .agg(F.count("*").alias("n_rows"), count_distinct("row_no").alias("n_records"))
        .filter(col("n_rows") > 1)
    )
    conflict_exprs = [
        expr(
            f"if(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in STATE_COLUMNS
    ]
    has_stayed, has_churned = (count_if(col(LABEL) == label) > 0 for label in (0, 1))
    return (
        lookup_join(
            nan_as_null(records_with_id), duplicate_ids, [CUSTOMER_KEY], "inner"
        )
        .groupBy(*duplicate_ids.columns)
        .agg(
            F.min("row_no").alias("first_row_no"),
            F.max("row_no").alias("last_row_no"),
            concat_ws(",", *conflict_exprs).alias("differing_columns"),
            (has_stayed & has_churned).alias("label_conflict"),
        )
    )


def training_readiness(features: DataFrame, key: str = "row_no") -> DataFrame:
    """Return a one-row reconciliation of a feature table: excluded row counts by reason and usable counts by class."""
    label = col(LABEL)
    status_conditions = {
        "n_null_label": label.isNull(),
        "n_other_label": ~is_labelled(),
        "n_incomplete": ~is_complete().eqNullSafe(True),
        "n_stayed": label == 0,
        "n_churned": label == 1,
    }
    row_status = coalesce(
        *[
            when(condition, index)
            for index, condition in enumerate(status_conditions.values())
        ]
    )
    n_rows = coalesce(F.sum("count"), lit(0))
    label_valid = (count_if(is_labelled()) == F.count("*")) & ~F.min(label).eqNullSafe(
        F.max(label)
    )
    return (
        features.groupBy(key, LABEL, row_status.alias("fate"))
        .count()
        .agg(
            n_rows.alias("n_rows"),
            (n_rows - F.count("*")).alias("n_repeats"),
            *[
                count_if(col("fate") == index).alias(name)
                for index, name in enumerate(status_conditions)
            ],
            label_valid.alias("label_valid"),
        )
        .withColumn("can_train", (col("n_stayed") > 0) & (col("n_churned") > 0))
    )

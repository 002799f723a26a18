"""Deduplication by key. Partial aggregation before the shuffle keeps hot keys from causing skewed tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming that rows with the same key are exact duplicates.

    String columns are added to the grouping key because aggregating them would force a sort-based aggregate.
    """
    return df.dropDuplicates(
        [name for name, dtype in df.dtypes if name == key or dtype == "string"]
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``order_by``."""
    values = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_latest"))
    return latest.selectExpr(*keys, "_latest.*").selectExpr(*df.columns)

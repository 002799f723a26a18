"""Small config tables embedded as literals in the query plan, so executors can read them without a Python worker."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, from_json, inline, lit


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a DataFrame with a broadcast hint from rows already in driver memory."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return broadcast(spark.range(0, 1, 1, 1).select(inline(parsed)))

"""Forward as-of join that matches each row to the next event with the same key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when, xxhash64

from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import with_running_totals
from holdfast.runtime import checkpointed


def join_next_event(
    df: DataFrame, events: DataFrame, key: str, row_time: str, event_time: str
) -> DataFrame:
    """Add the columns of the earliest event strictly after each row; null if there is none or the key is null.

    Events must be unique per key and timestamp. Rows and events are unioned into one timeline per key, where a row
    preceded by n events joins to event n + 1. Each row thus matches at most one event, and a skewed key can be split
    across tasks.
    """
    tagged_dfs = [
        df.select(
            key,
            col(row_time).alias("time"),
            lit(0).alias("events"),
            struct("*").alias("row"),
        ),
        events.select(
            key,
            col(event_time).alias("time"),
            lit(1).alias("events"),
            struct("*").alias("event"),
        ),
    ]
    timeline = (
        tagged_dfs[0]
        .unionByName(tagged_dfs[1], allowMissingColumns=True)
        .filter(col(key).isNotNull())
    )
    # On timestamp ties, sort the event first, then the rows by hash so they can be split across partitions.
    timeline = timeline.withColumn("turn", when(col("events") == 0, xxhash64("row")))
    running_counts = checkpointed(
        with_running_totals(timeline, [key], ["time", "turn"], ["events"])
    )
    numbered_events = running_counts.filter("events = 1").selectExpr(
        key, "running_events AS event_no", "event"
    )
    rows_to_match = running_counts.filter("events = 0").selectExpr(
        key, "running_events + 1 AS event_no", "row"
    )
    event_columns = [f"event.{name}" for name in events.columns if name != key]
    joined = lookup_join(rows_to_match, numbered_events, [key, "event_no"]).select(
        "row.*", *event_columns
    )
    return joined.unionByName(df.filter(col(key).isNull()), allowMissingColumns=True)

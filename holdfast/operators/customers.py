"""Customer state, built from the extract and subsequent updates.

A state row has ``customer_id``, the version of the update that set it (null for the extract), ``is_deleted`` and the
customer's attributes. Deleted customers keep a tombstone row, so that a late-arriving older update can't restore them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from holdfast.operators.copies import latest_per_key
from holdfast.schema import CUSTOMER_KEY, STATE_COLUMNS

VERSION_COLUMNS = ("changed_at", "update_id")
STATE_METADATA_COLUMNS = (CUSTOMER_KEY, *VERSION_COLUMNS, "is_deleted")


def latest_records(records: DataFrame) -> DataFrame:
    """Return the record with the highest ``row_no`` for each non-null customer ID."""
    return latest_per_key(
        records.filter(col(CUSTOMER_KEY).isNotNull()), [CUSTOMER_KEY], ["row_no"]
    )


def extract_states(
    records: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Build each customer's initial state from the extract alone."""
    return latest_records(records.select(CUSTOMER_KEY, "row_no", *columns)).select(
        CUSTOMER_KEY,
        lit(None).cast("timestamp").alias("changed_at"),
        lit(None).cast("bigint").alias("update_id"),
        lit(False).alias("is_deleted"),
        *columns,
    )


def update_states(
    updates: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Build each updated customer's state from their latest update."""
    return latest_per_key(
        updates.select(*STATE_METADATA_COLUMNS, *columns),
        [CUSTOMER_KEY],
        VERSION_COLUMNS,
    )


def current_customers(
    records: DataFrame, updates: DataFrame, columns: Sequence[str] = STATE_COLUMNS
) -> DataFrame:
    """Apply all updates to the extract in one shuffle and return the customers that are not deleted."""
    from_extract = records.filter(col(CUSTOMER_KEY).isNotNull()).select(
        CUSTOMER_KEY,
        col("row_no").alias("update_id"),
        lit(False).alias("is_deleted"),
        *columns,
    )
    # Extract rows have a null changed_at, which sorts first, so any update takes precedence over them.
    history = updates.select(*STATE_METADATA_COLUMNS, *columns).unionByName(
        from_extract, allowMissingColumns=True
    )
    return (
        latest_per_key(history, [CUSTOMER_KEY], VERSION_COLUMNS)
        .filter(~col("is_deleted"))
        .select(CUSTOMER_KEY, *columns)
    )


def newer_states(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming states that are newer than the stored ones, with the stored row, if any, in ``replaces``.

    Both inputs must have one row per customer.
    """
    joined = incoming.join(
        stored.select(CUSTOMER_KEY, struct("*").alias("replaces")), CUSTOMER_KEY, "left"
    )
    stored_version = struct(
        *[col("replaces")[name].alias(name) for name in VERSION_COLUMNS]
    )
    return joined.filter(struct(*VERSION_COLUMNS) > stored_version)

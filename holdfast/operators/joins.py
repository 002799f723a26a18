"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from holdfast.operators.reshape import unique_column_name
from holdfast.runtime import checkpointed, shuffle_partitions

BROADCAST_BYTES = 32 * 1024 * 1024
# Maximum build-side size per task for a shuffle hash join.
HASHED_BYTES = 16 * 1024 * 1024
MAX_SALTS = 2048


def _is_hot_key(rows: DataFrame, on: Sequence[str], num_salts: int) -> Column:
    """Return a predicate matching every key with over ``1 / num_salts`` of the rows, and at most ``num_salts`` keys."""
    key_hash = xxhash64(*on)
    hot_key_hashes = (
        rows.select(key_hash.alias("key")).freqItems(["key"], 1 / num_salts).first()[0]
    )
    return key_hash.isin(hot_key_hashes)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per join key, and its estimated size in bytes."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def measured(cls, df: DataFrame) -> "Lookup":
        """Wrap a materialized DataFrame. Sizing rows as JSON supports all types and tends to overestimate."""
        return cls(
            df, df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
        )

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES

    def join(self, rows: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``rows`` to the lookup table with an inner or left join.

        A small table is broadcast. Otherwise both sides are shuffled and hot keys are salted by source partition ID,
        which spreads even duplicate rows across tasks. A sort-merge join is used only when the table is too large
        per task for a shuffle hash join.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), list(on), how)
        num_partitions = shuffle_partitions(rows.sparkSession)
        num_salts = min(MAX_SALTS, 2 * num_partitions)
        salts_per_key = when(_is_hot_key(rows, on, num_salts), num_salts).otherwise(1)
        salt_column = unique_column_name(rows.join(self.table, list(on)), "_salt")
        salted_rows = rows.withColumn(salt_column, spark_partition_id() % salts_per_key)
        salted_table = self.table.withColumn(
            salt_column, explode(sequence(lit(0), salts_per_key - 1))
        )
        strategy = (
            "shuffle_hash" if self.n_bytes <= num_partitions * HASHED_BYTES else "merge"
        )
        return salted_rows.join(
            salted_table.hint(strategy), [*on, salt_column], how
        ).drop(salt_column)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Checkpoint ``lookup`` (one row per join key), estimate its size, and join ``rows`` to it."""
    return Lookup.measured(checkpointed(lookup)).join(rows, on, how)

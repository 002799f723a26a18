"""Helpers for writing streams to tables with exactly-once semantics."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.streaming import DataStreamWriter

from holdfast.runtime import is_local_mode
from holdfast.sources.folder import Folder
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import create_small_df

FILES_PER_BATCH = 1000

# Late rows must never be dropped, so state can't be expired with a watermark. RocksDB keeps it on disk instead of
# on the heap, and changelog checkpointing uploads only each micro-batch's changes.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _first_occurrences(keys: pa.Array) -> pa.Array:
    is_first = np.zeros(len(keys), dtype=bool)
    is_first[np.unique(keys.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null integer ``key``, no matter how late duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task without partial aggregation, so each
    Arrow batch is deduplicated before the shuffle to limit skew.
    """
    is_first = arrow_udf(_first_occurrences, "boolean").asNondeterministic()
    return stream.filter(is_first(key)).dropDuplicates([key])


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries started in the block retain them."""
    defaults = dict(STATE_STORE_SETTINGS)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_available_now(writer: DataStreamWriter, output_folder: Folder) -> None:
    """Process all available input, resuming from the checkpoint in ``output_folder``, then stop."""
    with _state_store_defaults(output_folder.spark):
        query = (
            writer.option("checkpointLocation", output_folder.path_of("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_to_table(stream: DataFrame, output_folder: Folder, name: str) -> DataFrame:
    """Append the stream to a Parquet table and return the table. Its metadata log lists only committed files."""
    run_available_now(
        stream.writeStream.format("parquet").option(
            "path", output_folder.path_of(name)
        ),
        output_folder,
    )
    return output_folder.read_table(name, stream.schema.toDDL())


def for_each_batch(
    stream: DataFrame,
    output_folder: Folder,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        output_folder,
    )


def read_or_empty(table: KeyedTable, schema: str) -> DataFrame:
    return (
        table.read()
        if table.exists()
        else create_small_df(table.folder.spark, [], schema)
    )


def upsert_to_table(
    aggregate: DataFrame, output_folder: Folder, name: str, key_columns: list[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a keyed table, writing only the rows that each micro-batch changes."""
    table = KeyedTable(output_folder / name, key_columns)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.latest_version() == batch_id:
            # A replayed batch is already written, but must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, batch_id)

    for_each_batch(aggregate, output_folder, upsert_batch)
    return read_or_empty(table, aggregate.schema.toDDL())

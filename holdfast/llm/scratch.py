"""Materialize intermediate results in the cluster's shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.folder import Folder

Store = Callable[[DataFrame], DataFrame]

# Shuffle files are never read again once a result is written, so clean them up immediately to free disk space.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Each Arrow batch sent to Python has several off-heap copies, and tasks process smaller slices anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(6 * 1024 * 1024),
}


def _write(folder: Folder, name: str, df: DataFrame) -> DataFrame:
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _WRITE_CONF}
    for key, value in _WRITE_CONF.items():
        conf.set(key, value)
    try:
        return folder.write_table(name, df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a table and return it. The table is not cleaned up, because the caller's result reads from it."""
    return _write(Folder.for_output(df.sparkSession, None, purpose), "rows", df)


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that writes a DataFrame to a temporary table and returns it. The tables are deleted on exit."""
    with Folder.temporary(spark, purpose) as folder:
        table_ids = count()
        yield lambda df: _write(folder, f"table-{next(table_ids)}", df)

"""Read and validate the input tables using their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.errors import SchemaMismatchError
from holdfast.runtime import repartition_small_scan
from holdfast.schema import TABLE_SCHEMAS, ddl


def table_path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or directory), dropping undeclared partition columns."""
    return (
        spark.read.schema(ddl(table))
        .parquet(table_path(data_dir, table))
        .selectExpr(*TABLE_SCHEMAS[table])
    )


def read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``score_payloads``, repartitioning small inputs to parallelize parsing."""
    return repartition_small_scan(
        read_table(spark, data_dir, "score_payloads"), ["payload_id"]
    )


def check_schema(
    spark: SparkSession, data_dir: str, table: str, optional: Sequence[str] = ()
) -> list[str]:
    """Validate the stored schema against the declared one, reading only Parquet footers.

    Columns in ``optional`` may be missing. Return the names of the missing optional columns.
    """
    actual_types = dict(spark.read.parquet(table_path(data_dir, table)).dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')}, expected {expected_type}"
        for name, expected_type in TABLE_SCHEMAS[table].items()
        if actual_types.get(name) != expected_type
        and (name in actual_types or name not in optional)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: " + "; ".join(mismatches))
    return [name for name in optional if name not in actual_types]


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that picks up files as they are added to it."""
    # The default maxFileAge would skip late files modified more than a week before the newest file.
    reader = spark.readStream.schema(ddl(table)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a plain path to be a directory, but a glob pattern can also match a single file.
    return reader.parquet(table_path(data_dir, "{" + table + "}")).selectExpr(
        *TABLE_SCHEMAS[table]
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of settings or results. Uses Arrow so that reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )

"""Streaming jobs that ingest new export files and apply updates to customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from holdfast.functions.features import is_labelled
from holdfast.functions.numeric import percent
from holdfast.operators.customers import extract_states, update_states
from holdfast.operators.exports import file_reports, parse_exports
from holdfast.operators.reshape import unpivot_columns
from holdfast.operators.segments import MAIN_SEGMENTS
from holdfast.plans.ingest import (
    RECORDS_TABLE,
    REJECTED_TABLE,
    select_accepted_records,
    rejected_lines,
)
from holdfast.runtime import cached
from holdfast.schema import LABEL
from holdfast.sources.customer_table import INITIAL_VERSION, CustomerTable
from holdfast.sources.folder import Folder
from holdfast.sources.keyed_table import KeyedTable
from holdfast.sources.tables import read_table, stream_table
from holdfast.streaming.runner import FILES_PER_BATCH, for_each_batch, read_or_empty

_FILE_REPORT_SCHEMA = "file_name string, n_lines bigint, n_accepted bigint, n_rejected bigint, n_duplicate_ids bigint, churn_rate double"
_SEGMENT_KEY = ["column_name", "segment"]
_COUNT_COLUMNS = ["n_customers", "n_churned"]


def stream_ingest_exports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally ingest CSV exports, which must each arrive complete, and report on each in ``file_reports``.

    Each micro-batch writes one partition to the records table and one to the quarantine table; a replay overwrites them.
    Set ``files_per_batch`` only if no export spans multiple Parquet files.
    """
    output_folder = Folder.for_output(spark, out_dir, "export-stream")
    reports = KeyedTable(output_folder / "file_reports", ["file_name"])

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        with cached(parse_exports(lines)) as parsed:
            tables = {
                RECORDS_TABLE: select_accepted_records(parsed),
                REJECTED_TABLE: rejected_lines(parsed),
            }
            output_folder.write_tables(
                {f"{name}/batch={batch_id}": df for name, df in tables.items()}
            )
            reports.upsert(file_reports(lines, parsed), batch_id)

    for_each_batch(
        stream_table(spark, data_dir, "export_lines", files_per_batch),
        output_folder,
        ingest_batch,
    )
    return read_or_empty(reports, _FILE_REPORT_SCHEMA)


def _segment_deltas(states: DataFrame, sign: int) -> DataFrame:
    """Return segment count deltas for each labelled, non-deleted state. ``sign`` is 1 to add or -1 to retract."""
    labelled = states.filter(~col("is_deleted") & is_labelled())
    unpivoted = unpivot_columns(
        labelled, MAIN_SEGMENTS, "string", keep=[LABEL]
    ).dropna()
    return unpivoted.select("column_name", "value", lit(sign), sign * col(LABEL)).toDF(
        *_SEGMENT_KEY, *_COUNT_COLUMNS
    )


def _segment_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy(*_SEGMENT_KEY).agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    return totals.withColumn(
        "churn_rate_pct", percent(col("n_churned"), col("n_customers"))
    )


def stream_segment_churn_rates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally maintain each segment's churn rate in ``segment_rates`` as updates and deletes arrive.

    The full customer extract is aggregated once. After that, each changed customer is subtracted from their old
    segments and added to the new ones.
    """
    output_folder = Folder.for_output(spark, out_dir, "segment-rates")
    columns = [*MAIN_SEGMENTS, LABEL]
    customers = CustomerTable(output_folder / "customers")
    segments = KeyedTable(output_folder / "segment_rates", _SEGMENT_KEY)
    customers.initialize(
        extract_states(read_table(spark, data_dir, "churn_records"), columns)
    )
    segments.upsert(
        _segment_totals(_segment_deltas(customers.initial(), 1)), INITIAL_VERSION
    )

    def apply_updates(updates: DataFrame, batch_id: int) -> None:
        version = INITIAL_VERSION + 1 + batch_id
        changes = customers.merge(update_states(updates, columns), version)
        deltas = _segment_deltas(changes, 1).union(
            _segment_deltas(changes.select("replaces.*"), -1)
        )
        totals = _segment_totals(
            deltas.union(
                segments.read(version - 1).select(*_SEGMENT_KEY, *_COUNT_COLUMNS)
            )
        )
        segments.upsert(totals, version, remove_if=col("n_customers") == 0)

    for_each_batch(
        stream_table(spark, data_dir, "record_updates", files_per_batch),
        output_folder,
        apply_updates,
    )
    return segments.read()

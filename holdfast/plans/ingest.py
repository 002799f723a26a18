"""Ingestion jobs for raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from holdfast.operators.exports import (
    LINE_KEY,
    check_headers,
    is_accepted,
    parse_exports,
    ensure_valid_row_numbers,
)
from holdfast.runtime import cached
from holdfast.schema import RECORD_COLUMNS
from holdfast.sources.csv_files import merge_multiline_records, read_export_lines
from holdfast.sources.folder import Folder
from holdfast.sources.tables import read_table

# This table name lets other jobs use the ingest output folder as their data folder.
RECORDS_TABLE = "churn_records.parquet"
REJECTED_TABLE = "rejected_lines"


def select_accepted_records(parsed: DataFrame) -> DataFrame:
    return parsed.filter(is_accepted()).select(*LINE_KEY, *RECORD_COLUMNS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~is_accepted()).select(*LINE_KEY, "line_text", "status")


def load_exports(
    lines: DataFrame, out: Folder, zero_fractions: bool = False, renumber: bool = False
) -> DataFrame:
    """Overwrite the records and quarantine tables in ``out``, and return every data line with its parse status."""
    with cached(parse_exports(lines, zero_fractions)) as parsed:
        records = (
            ensure_valid_row_numbers(select_accepted_records(parsed))
            if renumber
            else select_accepted_records(parsed)
        )
        records, rejected = out.write_tables(
            {RECORDS_TABLE: records, REJECTED_TABLE: rejected_lines(parsed)}
        )
    accepted = records.withColumns(
        {"status": lit("ok"), "row_no": col("source_row_no" if renumber else "row_no")}
    )
    return accepted.unionByName(rejected, allowMissingColumns=True).select(
        *LINE_KEY, "status", *RECORD_COLUMNS
    )


def ingest_raw_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    renumber: bool = False,
) -> DataFrame:
    """Parse the exported CSV lines into typed records and quarantine invalid lines.

    Returns every data line with its status and, if that is ``ok``, its record. To train on the stored records, set
    ``renumber``: training deduplicates on ``row_no``, and exports may have duplicate or missing row numbers.
    """
    out = Folder.for_output(spark, out_dir, "ingest")
    return load_exports(
        read_table(spark, data_dir, "export_lines"), out, renumber=renumber
    )


def ingest_csv_files(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest a CSV file or a folder of CSV files into ``out_dir``, which other jobs can use as their data folder.

    Quoted line breaks and integers formatted like ``41.0`` are accepted. If row numbers are missing or duplicated, the
    stored records are renumbered so that distinct customers are not treated as duplicates.
    """
    lines = merge_multiline_records(read_export_lines(spark, csv_path))
    return load_exports(
        lines,
        Folder.for_output(spark, out_dir, "ingest"),
        zero_fractions=True,
        renumber=True,
    )


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's missing and extra columns before ingestion, and whether it is usable for training."""
    return check_headers(read_table(spark, data_dir, "export_lines"))

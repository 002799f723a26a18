"""Read and write customer data as CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from holdfast.functions.csv_text import has_unclosed_quote, split_fields
from holdfast.operators.exports import extract_fields
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import with_running_totals
from holdfast.runtime import checkpointed
from holdfast.sources.folder import Folder

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A quote left open for more lines than this is treated as malformed, and each line is parsed as a separate record.
MAX_RECORD_LINES = 10_000


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as raw lines with ``file_name``, ``line_no`` (1-based) and ``line_text`` columns.

    Large files are read as parallel input splits. Lines are numbered within each split, then offset by the
    line count of the preceding splits.
    """
    split_keys = ["file_name", "split_start"]
    lines = checkpointed(
        spark.read.text(str(path)).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    running_line_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = lines.groupBy(*split_keys).agg(
        (running_line_count - F.max("serial")).alias("offset")
    )
    with_offsets = lookup_join(lines, offsets, split_keys, "inner")
    return with_offsets.select(
        "file_name", (col("serial") + col("offset")).alias("line_no"), "line_text"
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each record that contains quoted line breaks, keeping its first line number.

    Line breaks are normalized to ``\\n``. Lines that do not form a valid record stay separate, so a stray quote only
    affects its own line. Quote state is derived from running totals to avoid reading a whole file in one task: each
    line resets the state to open or closed, preserves it, or toggles it, and the totals count toggles since the last
    reset.
    """
    opens_quote = has_unclosed_quote(col("line_text"))
    if lines.filter(opens_quote).isEmpty():
        return lines
    keeps_quote_open = has_unclosed_quote(concat(lit('"'), "line_text"))
    transitions = {
        "settles": (opens_quote == keeps_quote_open).cast("int"),
        "flips": (opens_quote & ~keeps_quote_open).cast("int"),
    }
    with_totals = checkpointed(
        with_running_totals(
            lines.withColumns(transitions),
            ["file_name"],
            ["line_no"],
            list(transitions),
        )
    )
    segment_keys = ["file_name", "running_settles"]
    record_keys = ["file_name", "record_no"]
    reset_states = with_totals.filter("settles = 1").select(
        *segment_keys, (opens_quote.cast("int") + col("running_flips")).alias("base")
    )
    with_end_flags = lookup_join(with_totals, reset_states, segment_keys).selectExpr(
        *lines.columns, "1 - (coalesce(base, 0) + running_flips) % 2 AS ends"
    )
    numbered = with_running_totals(with_end_flags, ["file_name"], ["line_no"], ["ends"])
    numbered = checkpointed(
        numbered.selectExpr(*lines.columns, "running_ends - ends AS record_no")
    )

    multiline_counts = (
        numbered.groupBy(*record_keys)
        .count()
        .filter(col("count").between(2, MAX_RECORD_LINES))
    )
    with_line_counts = lookup_join(numbered, multiline_counts, record_keys)
    sorted_lines = sort_array(collect_list(struct("line_no", "line_text"))).alias(
        "parts"
    )
    record_text = array_join("parts.line_text", "\n")
    merged_record = array(
        struct(expr("parts[0].line_no AS line_no"), record_text.alias("line_text"))
    )
    output_lines = inline(
        when(split_fields(record_text).isNotNull(), merged_record).otherwise(
            col("parts")
        )
    )
    merged = (
        with_line_counts.filter("count IS NOT NULL")
        .groupBy(*record_keys)
        .agg(sorted_lines)
        .select("file_name", output_lines)
    )
    return checkpointed(
        with_line_counts.filter("count IS NULL")
        .select(*lines.columns)
        .unionByName(merged)
    )


def read_csv_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` using each CSV file's own header, casting all-numeric columns to double.

    Columns missing from a file are null for its rows. Malformed lines are null in every column.
    """
    raw_fields = checkpointed(
        extract_fields(
            merge_multiline_records(read_export_lines(spark, path)), columns
        ).select("texts")
    )
    fields = [get("texts", index) for index in range(len(columns))]
    numeric_flags = raw_fields.agg(
        *[count(field) == count(field.try_cast("double")) for field in fields]
    ).first()
    typed_fields = [
        field.cast("double") if is_numeric else field
        for field, is_numeric in zip(fields, numeric_flags, strict=True)
    ]
    return raw_fields.select(*typed_fields).toDF(*columns)


def write_csv(folder: Folder, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as CSV with headers, overwriting existing output, and return a DataFrame of the written files."""
    df.write.options(**_CSV_OPTIONS).csv(folder.path_of(name), mode="overwrite")
    return (
        folder.spark.read.options(**_CSV_OPTIONS)
        .schema(df.schema)
        .csv(folder.path_of(name), mode="FAILFAST")
    )

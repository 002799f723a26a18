"""Parse CSV export lines into typed customer records, resolving columns from each file's own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    md5,
    size,
    struct,
    to_json,
    try_divide,
    unhex,
    when,
)

from holdfast.functions.csv_text import (
    has_only_numeric_chars,
    null_if_missing,
    split_fields,
    strip_zero_fraction,
)
from holdfast.functions.features import is_labelled
from holdfast.functions.sql_text import aliased, literal
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import with_row_number
from holdfast.operators.reshape import non_finite_as_null, with_expressions
from holdfast.runtime import checkpointed, repartition_small_scan
from holdfast.schema import INPUTS, LABEL, RECORD_COLUMNS, RECORD_TYPES, SOURCE_NAMES

LINE_KEY = ("file_name", "line_no")
EXPECTED_HEADER = [SOURCE_NAMES[name] for name in RECORD_COLUMNS]
TRAINING_HEADER = [SOURCE_NAMES[name] for name in (*INPUTS, LABEL)]


def is_accepted() -> Column:
    return col("status") == "ok"


def _is_data_line() -> Column:
    return (col("line_no") != 1) & (col("line_text") != "")


def _names_or_empty(names: Column) -> Column:
    return coalesce(names, array().cast("array<string>"))


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first line, if any, into column ``names``. An empty or malformed header yields no names."""
    text = col("line_text")
    names = _names_or_empty(when(text != "", split_fields(text)))
    return lines.filter(col("line_no") == 1).select("file_name", names.alias("names"))


def extract_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the data lines with their header's column count as ``width`` and the named raw fields as ``texts``.

    ``texts`` is null unless the line has the same number of fields as its header.
    """
    indices = ", ".join(
        f"int(array_position(names, {literal(name)})) - 1" for name in names
    )
    layouts = _parse_headers(lines).selectExpr(
        "file_name", "size(names) AS width", f"array({indices}) AS places"
    )
    fields_expr = f"transform(places, place -> {null_if_missing('get(fields, place)')})"
    return (
        lookup_join(
            repartition_small_scan(lines, LINE_KEY).filter(_is_data_line()),
            layouts,
            ["file_name"],
        )
        .withColumn("fields", split_fields(col("line_text")))
        .selectExpr(
            *LINE_KEY,
            "line_text",
            "width",
            f"if(array_size(fields) = width, {fields_expr}, NULL) AS texts",
        )
    )


def parse_exports(lines: DataFrame, allow_zero_fractions: bool = False) -> DataFrame:
    """Parse each data line into its key, a ``status``, and either the record columns (if ``ok``) or the raw text.

    The error statuses are ``no_header``, ``bad_shape`` (malformed quoting, or a field count that differs from the
    header's) and ``bad_number``. With ``allow_zero_fractions``, an integer may be written like ``41.0``.
    """
    field_exprs = {
        name: f"get(texts, {index})" for index, name in enumerate(RECORD_COLUMNS)
    }
    numeric_exprs = {
        name: expr
        for name, expr in field_exprs.items()
        if RECORD_TYPES[name] != "string"
    }
    if allow_zero_fractions:
        numeric_exprs = {
            name: strip_zero_fraction(expr) for name, expr in numeric_exprs.items()
        }
    casts = {
        name: f"if(plain, try_cast({expr} AS {RECORD_TYPES[name]}), NULL)"
        for name, expr in numeric_exprs.items()
    }
    cast_failed = " OR ".join(
        f"({name} IS NULL AND {expr} IS NOT NULL)"
        for name, expr in numeric_exprs.items()
    )
    status = f"""CASE
        WHEN width IS NULL THEN 'no_header'
        WHEN texts IS NULL THEN 'bad_shape'
        WHEN {cast_failed} THEN 'bad_number'
        ELSE 'ok' END"""
    record_exprs = {name: f"if(status = 'ok', {name}, NULL)" for name in RECORD_COLUMNS}
    return (
        extract_fields(lines, EXPECTED_HEADER)
        .withColumn("plain", F.expr(has_only_numeric_chars(numeric_exprs.values())))
        .transform(with_expressions, {**field_exprs, **casts})
        .transform(non_finite_as_null)
        .withColumn("status", F.expr(status))
        .selectExpr(
            *LINE_KEY,
            "status",
            "if(status = 'ok', NULL, line_text) AS line_text",
            *aliased(record_exprs),
        )
    )


def ensure_valid_row_numbers(records: DataFrame) -> DataFrame:
    """Ensure that ``row_no`` is non-null and shared only by exact duplicates, as downstream jobs require.

    The source row numbers are kept if they already meet this constraint. Otherwise the distinct records are renumbered
    in file and line order. Either way, ``source_row_no`` preserves the original value.
    """
    records = records.withColumn("source_row_no", col("row_no"))
    hashed = records.withColumn("content", unhex(md5(to_json(struct(*RECORD_COLUMNS)))))
    distinct = checkpointed(
        hashed.groupBy("content", "row_no").agg(
            F.min(struct(*LINE_KEY)).alias("first_line")
        )
    )
    if (
        distinct.groupBy("row_no")
        .count()
        .filter("row_no IS NULL OR count > 1")
        .isEmpty()
    ):
        return records
    row_numbers = with_row_number(distinct, [], ["first_line"]).select(
        "content", "position"
    )
    numbered = lookup_join(hashed, row_numbers, ["content"], "inner")
    return numbered.withColumn("row_no", col("position")).select(*records.columns)


def check_headers(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the expected header and count its data lines."""
    line_counts = lines.groupBy("file_name").agg(
        count_if(_is_data_line()).alias("n_data_lines")
    )
    names = _names_or_empty(col("names"))
    return line_counts.join(_parse_headers(lines), "file_name", "left").select(
        "file_name",
        size(names).alias("n_columns"),
        array_join(array_except(lit(EXPECTED_HEADER), names), ",").alias(
            "missing_columns"
        ),
        array_join(
            F.filter(names, lambda name: ~name.isin(EXPECTED_HEADER)), ","
        ).alias("extra_columns"),
        (names == lit(EXPECTED_HEADER)).alias("exact_match"),
        (size(array_except(lit(TRAINING_HEADER), names)) == 0).alias("can_train"),
        "n_data_lines",
    )


def file_reports(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Report accepted and rejected lines, duplicate customer IDs and the churn rate for each file in ``lines``."""
    customer_counts = parsed.groupBy("file_name", "customer_id").agg(
        count("*").alias("lines"),
        count_if(is_accepted()).alias("accepted"),
        count_if(is_labelled()).alias("labelled"),
        count_if(col(LABEL) == 1).alias("churned"),
    )
    file_defaults = lines.select(
        "file_name", lit(0).alias("lines"), lit(0).alias("accepted")
    )
    return (
        customer_counts.unionByName(file_defaults, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("n_lines"),
            F.sum("accepted").alias("n_accepted"),
            (F.sum("lines") - F.sum("accepted")).alias("n_rejected"),
            (F.sum("accepted") - count_if(col("accepted") > 0)).alias(
                "n_duplicate_ids"
            ),
            try_divide(F.sum("churned"), F.sum("labelled")).alias("churn_rate"),
        )
    )

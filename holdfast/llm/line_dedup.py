"""Corpus-wide passage deduplication using sliding windows of consecutive lines.

Each window spans ``width`` lines, and all-blank windows are skipped. The first occurrence of a window, ordered by
document id and line number, is kept. Every line covered by a later occurrence is removed, including within the same
document. Lines are split on ``\\n`` and compared without normalization, using 128 bits of hash.

Null or empty texts and texts with fewer than ``width`` lines are unchanged. Texts are never truncated, and empty input
returns an empty result. See ``deduplicate_by_id`` for how null and duplicate ids are handled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)

from holdfast.llm.corpus import WORD_PATTERN, deduplicate_by_id, join_results
from holdfast.llm.scratch import scratch_tables, materialize
from holdfast.operators.joins import Lookup
from holdfast.operators.reshape import unique_column_name

WINDOW_LINES = 3


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return two hashes per window and its position (``place``): the document id and zero-based start line."""
    texts = docs.select("doc_id", split("text", "\n").alias("lines"))
    n_windows = greatest(size("lines") - (width - 1), lit(0))
    shifted = arrays_zip(
        *[F.slice("lines", offset + 1, n_windows) for offset in range(width)]
    )
    windows = texts.select("doc_id", posexplode(shifted).alias("line", "window"))
    passage = concat_ws("\n", *[col("window")[str(offset)] for offset in range(width)])
    return windows.filter(passage.rlike(WORD_PATTERN)).select(
        xxhash64(passage).alias("hash"),
        xxhash64(lit(1), passage).alias("second_hash"),
        struct("doc_id", "line").alias("place"),
    )


def _merge_windows(starts: Column, width: int) -> Column:
    """Merge overlapping or adjacent windows into ``[start, stop)`` line spans. ``starts`` must be sorted."""
    first_starts = F.filter(
        starts, lambda line, i: coalesce(get(starts, i - 1) + width < line, lit(True))
    )
    last_starts = F.filter(
        starts, lambda line, i: coalesce(line + width < get(starts, i + 1), lit(True))
    )
    spans = zip_with(
        first_starts, last_starts, lambda first, last: struct(first, last + width)
    )
    return spans.cast("array<struct<start int, stop int>>")


def _find_repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """Return the duplicate line spans for each document that has any.

    Windows are partially aggregated before the shuffle, so a window can occur in any number of documents.
    """
    keys = ["hash", "second_hash"]
    windows = _hash_line_windows(docs, width)
    with scratch_tables(docs.sparkSession, "line-windows") as store:
        windows = store(windows)
        window_counts = windows.groupBy(*keys).agg(
            F.min("place").alias("first"), count("*").alias("n")
        )
        first_occurrences = Lookup.measured(
            store(window_counts.filter("n > 1").drop("n"))
        )
        duplicates = (
            first_occurrences.join(windows, keys, "inner")
            .filter("place != first")
            .select("place.*")
        )
        starts = duplicates.groupBy("doc_id").agg(
            sort_array(collect_list("line")).alias("starts")
        )
        return materialize(
            starts.select(
                "doc_id", _merge_windows(col("starts"), width).alias("spans")
            ),
            "spans",
        )


def _remove_spans(lines: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], size(lines))
    retained_slices = zip_with(
        starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
    )
    return array_join(flatten(retained_slices), "\n")


def _clean_documents(docs: DataFrame, width: int, spans_col: str) -> DataFrame:
    """Remove duplicate spans from ``text`` and record them in ``spans_col``, which is null for unchanged documents."""
    docs, lines_col = deduplicate_by_id(docs), unique_column_name(docs, "lines")
    joined = join_results(docs, _find_repeated_spans(docs, width), spans_col)
    joined = joined.withColumn(
        lines_col, when(col(spans_col).isNotNull(), split("text", "\n"))
    )
    return joined.withColumn(
        "text", coalesce(_remove_spans(col(lines_col), col(spans_col)), "text")
    ).drop(lines_col)


def dedup_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Return each ``doc_id`` with its deduplicated ``text``, ``removed_spans`` and ``n_removed_lines``."""
    cleaned = _clean_documents(docs.select("doc_id", "text"), width, "spans")
    spans = coalesce("spans", array())
    n_removed = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return cleaned.select(
        "doc_id",
        "text",
        spans.alias("removed_spans"),
        n_removed.alias("n_removed_lines"),
    )


def drop_repeated_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Remove duplicate passages, preserving all columns, and drop documents that lose all their words as a result.

    If an ``n_chars`` column is present, it is recomputed for the modified texts.
    """
    spans_col = unique_column_name(docs, "spans")
    is_unchanged = col(spans_col).isNull()
    cleaned = _clean_documents(docs, width, spans_col).filter(
        is_unchanged | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return cleaned.drop(spans_col)

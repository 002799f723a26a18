"""Helpers for reading, deduplicating and joining corpus tables, and the shared word pattern."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    to_json,
)

from holdfast.functions.sql_text import quoted
from holdfast.llm.scratch import materialize
from holdfast.operators.joins import Lookup
from holdfast.operators.reshape import unique_column_name
from holdfast.sources.tables import table_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``pages`` or ``files`` table."""
    return spark.read.parquet(table_path(data_dir, table))


def null_to_empty(column: str) -> Column:
    return coalesce(column, lit("")).alias(column)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ID, as input for operators that compare documents with each other.

    Rows with a null ID can't be referenced and are dropped. For duplicate IDs, the row with the greatest
    ``content_col`` value is kept. Duplicates are detected from the IDs alone, and only those rows are compared, once.
    """
    valid_df = df.filter(col(key).isNotNull())
    duplicate_ids = valid_df.groupBy(key).count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return valid_df
    count_col = unique_column_name(df, "n_rows")
    with_counts = join_results(
        valid_df, materialize(duplicate_ids, "repeated-ids"), count_col, key
    )
    dupes = (
        with_counts.filter(isnotnull(count_col))
        .drop(count_col)
        .select(key, struct("*").alias("row"))
    )
    sort_key = struct(col("row")[content_col], to_json("row"))
    deduped = materialize(
        dupes.groupBy(key).agg(max_by("row", sort_key).alias("row")).select("row.*"),
        "chosen-rows",
    )
    return with_counts.filter(isnull(count_col)).drop(count_col).union(deduped)


def join_results(
    docs: DataFrame, results: DataFrame, output_col: str, key: str = "doc_id"
) -> DataFrame:
    """Left join a materialized table of IDs and values to add ``output_col``, which is null for unmatched documents.

    The table is broadcast if its measured size is small; otherwise the documents are shuffled once.
    """
    lookup = Lookup.measured(results.toDF(key, output_col))
    return lookup.join(docs, [key]).select(*map(quoted, docs.columns), output_col)


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the documents whose ID is not in the materialized table ``excluded_ids``."""
    flag = unique_column_name(docs, "dropped")
    return (
        join_results(docs, excluded_ids.select("doc_id", lit(True)), flag)
        .filter(isnull(flag))
        .drop(flag)
    )

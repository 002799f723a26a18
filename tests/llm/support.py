"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from holdfast.sources.tables import create_small_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "count",
    "row",
    "size",
    "spans",
    "lines",
    "copies",
    "kept",
    "component_id",
    "id",
    "hash",
    "block",
    "a.b",
]
CONFLICTING_COLUMNS += ["_salt", "n_rows"]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int, words_per_line: int = 12) -> str:
    """Generate deterministic text from synthetic words mixed with stopwords."""
    rng = random.Random(seed)
    syllables = "ba ko ti lu me ra sen dor vi nal pe gu".split()
    stopwords = "the the the of of and to in a is".split()
    tokens = [
        (
            rng.choice(stopwords)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=3))
        )
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_small_df(spark, full_rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*", *[f"map('made', 'up') AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


LONG_TEXT = generate_text(1, 120_000)
# Covers nulls in every column, empty and very long texts, a duplicate row, an ID with two texts, and duplicate texts.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, ""),
    (3, " \t\n\n\n\r\n"),
    (4, LONG_TEXT),
    (5, generate_text(5, 60), None, "books"),
    (5, generate_text(5, 60), None, "books"),
    (6, "a lesser text"),
    (6, "the greater text"),
    (7, generate_text(5, 60), "en", None),
    (-(2**63), "Élan 日本語 😀 \x00"),
    (None, generate_text(9, 40)),
]
# Expected text for each non-null ID after deduplication.
EDGE_CASE_TEXTS = {row[0]: row[1] for row in EDGE_CASE_ROWS if row[0] is not None}


def collect_by_key(
    df: DataFrame, column: str | None = None, key: str = "doc_id"
) -> dict:
    rows = df.collect()
    by_key = {row[key]: row[column] if column else row for row in rows}
    assert len(by_key) == len(rows)
    return by_key

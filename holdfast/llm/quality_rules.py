"""Heuristic quality filters that reject text that is too short, repetitive, or atypical for its language.

A language's reference consists of two histograms over all its documents that pass the length and repetition rules and
have a low symbol-to-word ratio: one of character classes, and one of the most frequent words with an extra bin for all
others. Each document's histograms are compared with these by Jensen-Shannon distance. Short texts diverge from any
reference because of sampling noise, so the threshold is raised by the expected noise, and the check is skipped below a
minimum length.
"""

import json
import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)

from holdfast.llm.batches import (
    Words,
    normalize_words,
    byte_histograms,
    histograms,
    compute_text_metrics,
    cache_per_worker,
    slice_text_batches,
)
from holdfast.llm.corpus import null_to_empty
from holdfast.llm.scratch import scratch_tables, materialize
from holdfast.operators.joins import Lookup

SYMBOLS = b"#*$%&|<>"
# Character classes by UTF-8 leading byte. Outside ASCII, that byte identifies a range of Unicode scripts.
CHARACTER_CLASSES = {
    "vowel": b"aeiou",
    "consonant": b"bcdfghjklmnpqrstvwxyz",
    "capital": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" ",
    "break": b"\t\n\v\f\r",
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": SYMBOLS,
    "technical": b"+/=@[\\]^_`{}~",
    "control": [*range(0x09), *range(0x0E, 0x20), 0x7F],
    "accented": range(0xC2, 0xCE),
    "other_alphabet": range(0xCE, 0xE2),
    "typographic": [0xE2],
    "east_asian": range(0xE3, 0xEE),
    "special": range(0xEE, 0xF5),
}


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Distances range from 0 to 1."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_char_distance: float = 0.25
    max_word_distance: float = 0.25
    min_chars_judged: int = 80
    min_words_judged: int = 30
    common_words: int = 24
    max_reference_symbols_per_word: float = 0.1
    # Minimum word count for a language to get a reference, regardless of corpus size.
    min_reference_words: int = 1000


@dataclass(frozen=True)
class LanguageReference:
    lang: str
    words: list[str]
    word_counts: list[int]
    class_counts: list[int]


def class_histograms(byte_counts: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [
            byte_counts[:, list(members)].sum(axis=1)
            for members in CHARACTER_CLASSES.values()
        ]
    )


def jensen_shannon(counts: np.ndarray, reference: list[int]) -> np.ndarray:
    """Return each row's Jensen-Shannon distance from ``reference``: the square root of the divergence in bits."""
    p = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    q = np.broadcast_to(np.divide(reference, sum(reference)), p.shape)
    mixture = (p + q) / 2
    kl_terms = sum(
        dist * np.log2(np.divide(dist, mixture, out=np.ones(p.shape), where=dist > 0))
        for dist in (p, q)
    )
    return np.sqrt(kl_terms.sum(axis=1).clip(min=0) / 2)


def _count_repeated_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    rows = pc.list_parent_indices(lines_per_text).to_numpy()[is_nonblank]
    distinct_line_rows = (
        np.unique(
            rows << 32 | lines.dictionary_encode().indices.to_numpy()[is_nonblank]
        )
        >> 32
    )
    return np.bincount(rows, minlength=len(texts)) - np.bincount(
        distinct_line_rows, minlength=len(texts)
    )


def _apply_base_rules(
    words: Words, thresholds: QualityThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's repeated word count and whether it is too short or too repetitive."""
    n_repeated = words.per_text(words.in_repeated_windows(thresholds.repeat_window))
    return n_repeated, (words.counts < thresholds.min_words) | (
        100 * n_repeated > thresholds.max_repeat_percent * words.counts
    )


def _with_language(docs: DataFrame) -> DataFrame:
    language = col("lang") if "lang" in docs.columns else lit(None)
    return docs.select(
        "doc_id",
        coalesce(language.cast("string"), lit("")).alias("lang"),
        null_to_empty("text"),
    )


def language_references(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Materialize a table with the ``LanguageReference`` fields for each language, aggregated over all of ``docs``.

    Documents without a language are grouped under ``""``.
    """

    def count_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                words = Words.of(texts)
                byte_counts = byte_histograms(texts)
                has_few_symbols = (
                    byte_counts[:, list(SYMBOLS)].sum(axis=1)
                    <= thresholds.max_reference_symbols_per_word * words.counts
                )
                is_eligible = has_few_symbols & ~_apply_base_rules(words, thresholds)[1]
                word_counts = np.bincount(
                    words.codes[is_eligible[words.rows]],
                    minlength=len(words.vocabulary),
                )
                class_counts = class_histograms(byte_counts)[is_eligible].sum(axis=0)
                for kind, items, n in (
                    ("word", normalize_words(words.vocabulary), word_counts),
                    ("class", list(CHARACTER_CLASSES), class_counts),
                ):
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(n)),
                            "kind": pa.repeat(kind, len(n)),
                            "item": items,
                            "n": n,
                        }
                    )

    partial_counts = (
        _with_language(docs)
        .drop("doc_id")
        .mapInArrow(count_items, "lang string, kind string, item string, n bigint")
    )
    with scratch_tables(docs.sparkSession, "language-references") as store:
        counts = store(
            partial_counts.filter("n > 0")
            .groupBy("lang", "kind", "item")
            .agg(F.sum("n").alias("n"))
        )
        word_totals = (
            counts.filter("kind = 'word'")
            .groupBy("lang")
            .agg(F.sum("n").alias("total"))
        )
        # Spark applies the rank limit within each task before shuffling for the window.
        rank = row_number().over(
            Window.partitionBy("lang", "kind").orderBy(desc("n"), "item")
        )
        top_items = counts.withColumn("rank", rank).filter(
            col("rank") <= max(thresholds.common_words, len(CHARACTER_CLASSES))
        )
        is_common = (col("kind") == "word") & (col("rank") <= thresholds.common_words)
        language_stats = top_items.groupBy("lang").agg(
            sort_array(
                collect_list(when(is_common, struct("rank", "item", "n")))
            ).alias("common"),
            expr(
                "map_from_entries(collect_list(if(kind = 'class', struct(item, n), NULL))) AS classes"
            ),
        )
        references = language_stats.join(
            word_totals.filter(col("total") >= thresholds.min_reference_words), "lang"
        ).select(
            "lang",
            col("common.item").alias("words"),
            expr(
                "array_append(common.n, aggregate(common.n, total, (rest, n) -> rest - n)) AS word_counts"
            ),
            array(
                *[expr(f"coalesce(classes['{name}'], 0)") for name in CHARACTER_CLASSES]
            ).alias("class_counts"),
        )
        return materialize(references, "language-references")


def _deserialize_references(packed: Iterable[str]) -> list[LanguageReference]:
    return sorted(
        (LanguageReference(**json.loads(text)) for text in packed),
        key=lambda reference: reference.lang,
    )


def _candidate_references(
    batch: pa.RecordBatch, all_references: list[LanguageReference]
) -> Iterator[tuple[LanguageReference, np.ndarray]]:
    """Yield (reference, row mask) pairs. Rows match their language's reference, or all if their language is unknown."""
    languages = batch["lang"].to_numpy(zero_copy_only=False)
    is_unknown = languages == ""
    for reference in _deserialize_references(
        batch["packed"].filter(~is_unknown).drop_null().unique().to_pylist()
    ):
        yield reference, languages == reference.lang
    if is_unknown.any():
        yield from ((reference, is_unknown) for reference in all_references)


def _measure_divergence(
    candidates: Iterable[tuple[LanguageReference, np.ndarray]],
    words: Words,
    class_counts: np.ndarray,
    thresholds: QualityThresholds,
) -> dict:
    """Return each text's nearest candidate reference, its character and word distances, and whether either is too large."""
    sizes = np.array([class_counts.sum(axis=1), words.counts])
    best_distances = np.full(sizes.shape, np.inf)
    best_langs = np.full(len(class_counts), None)
    vocabulary = normalize_words(words.vocabulary)
    for reference, mask in candidates:
        rows = np.flatnonzero(mask)
        top_words = pa.array(reference.words, pa.string())
        bins = (
            pc.index_in(vocabulary, top_words)
            .fill_null(len(top_words))
            .to_numpy()[words.codes[mask[words.rows]]]
        )
        word_counts = histograms(
            np.repeat(np.arange(len(rows)), words.counts[rows]),
            bins,
            len(rows),
            len(top_words) + 1,
        )
        distances = [
            jensen_shannon(class_counts[rows], reference.class_counts),
            jensen_shannon(word_counts, reference.word_counts),
        ]
        is_closer = sum(distances) < best_distances[:, rows].sum(axis=0)
        best_distances[:, rows[is_closer]], best_langs[rows[is_closer]] = (
            np.array(distances)[:, is_closer],
            reference.lang,
        )
    is_evaluated = np.isfinite(best_distances) & (
        sizes >= [[thresholds.min_chars_judged], [thresholds.min_words_judged]]
    )
    # A sample of size n over k bins has an expected divergence of (k - 1) / (8 n ln 2) bits from its true distribution.
    sampling_noise = np.array(
        [[len(CHARACTER_CLASSES) - 1], [thresholds.common_words]]
    ) / (8 * math.log(2) * sizes.clip(min=1))
    is_divergent = is_evaluated & (
        best_distances**2
        > np.square([[thresholds.max_char_distance], [thresholds.max_word_distance]])
        + sampling_noise
    )
    return {
        "reference": best_langs,
        "char_distance": np.ma.array(best_distances[0], mask=~is_evaluated[0]),
        "word_distance": np.ma.array(best_distances[1], mask=~is_evaluated[1]),
        "divergent": is_divergent.any(axis=0),
    }


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    references: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` with its counts, distances and ``kept`` flag.

    ``references`` can be the ``language_references`` of a trusted corpus; by default they are computed from ``docs``.
    A document whose ``lang`` has no reference is checked only for length and repetition. One whose ``lang`` is null,
    empty or missing is compared with the nearest reference, with ties broken by name. A distance is null when its check
    is skipped. Rows are evaluated independently, so null and duplicate ids are preserved. Null text is treated as empty
    and fails, text is never truncated, other columns are ignored, and empty input returns an empty result.
    """
    references = (
        language_references(docs, thresholds) if references is None else references
    )
    fields = struct("lang", "words", "word_counts", "class_counts")
    texts = _with_language(docs)
    references_json = references.select("lang", to_json(fields).alias("packed"))
    # Collect all references only if a row without a language needs the nearest-reference search.
    collected_json = (
        []
        if texts.filter("lang = ''").isEmpty()
        else [row.packed for row in references_json.collect()]
    )
    get_all_references = cache_per_worker(
        docs.sparkSession, _deserialize_references, collected_json
    )

    def compute_metrics(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        byte_counts = byte_histograms(batch["text"])
        class_counts = class_histograms(byte_counts)
        n_repeated, base_failed = _apply_base_rules(words, thresholds)
        divergence = _measure_divergence(
            _candidate_references(batch, get_all_references()),
            words,
            class_counts,
            thresholds,
        )
        return divergence | {
            "n_words": words.counts,
            "word_chars": class_counts.sum(axis=1)
            - byte_counts[:, list(string.whitespace.encode())].sum(axis=1),
            "n_symbols": byte_counts[:, list(SYMBOLS)].sum(axis=1),
            "n_dup_lines": _count_repeated_lines(batch["text"]),
            "n_repeat_words": n_repeated,
            "base_failed": base_failed,
            "kept": ~base_failed & ~divergence["divergent"],
        }

    schema = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
        base_failed boolean, kept boolean, reference string, char_distance double, word_distance double,
        divergent boolean"""
    joined = Lookup.measured(references_json).join(texts, ["lang"])
    return compute_text_metrics(
        joined, compute_metrics, schema, ["doc_id", "lang", "packed"]
    ).drop("lang", "packed")

"""Two feature views for document classifiers: text content and page metadata.

Each view has a list of hashed categorical features (``tokens``) and a fixed number of numeric features (``measures``).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, pmod

from holdfast.llm.batches import (
    Words,
    to_list_array,
    normalize_words,
    byte_histograms,
    histograms,
    compute_text_metrics,
    matrix_to_list_array,
    sorted_distinct,
    hash_strings,
)
from holdfast.llm.quality_rules import class_histograms

VIEWS = ("content", "metadata")
TOKEN_BITS = 24
# A word's prefix serves as its stem. It covers all inflections, including those absent from the labelled documents.
STEM_CHARS = 5
METADATA_COLUMNS = ("source", "lang")


def _content_features(texts: pa.Array, words: Words) -> dict:
    """Hash distinct words and stems; compute ratios of character classes, word lengths, repeated and distinct words.

    A stem is emitted once per distinct word that has it, so repeating a word adds no tokens.
    """
    terms = pc.dictionary_encode(normalize_words(words.vocabulary))
    hashes = [
        hash_strings(form)
        for form in (
            terms.dictionary,
            pc.utf8_slice_codeunits(terms.dictionary, 0, STEM_CHARS),
        )
    ]
    tokens = (np.column_stack(hashes) >> np.uint64(64 - TOKEN_BITS)).astype(np.int32)
    rows, codes = np.divmod(
        sorted_distinct(words.rows << 32 | terms.indices.to_numpy()[words.codes]), 2**32
    )
    doc_tokens = tokens[codes]
    keep_mask = np.column_stack(
        [np.ones(len(doc_tokens), bool), doc_tokens[:, 0] != doc_tokens[:, 1]]
    )
    n_distinct = np.bincount(rows, minlength=len(texts))
    n_tokens = n_distinct + np.bincount(rows[keep_mask[:, 1]], minlength=len(texts))

    class_counts = class_histograms(byte_histograms(texts))
    length_bins = np.digitize(
        pc.utf8_length(words.vocabulary).to_numpy(), [2, 4, 7, 12, 20]
    )
    counts = [
        histograms(words.rows, length_bins[words.codes], len(texts), 6),
        n_distinct,
    ]
    counts += [words.per_text(words.in_repeated_windows(width)) for width in (2, 5)]
    n_chars, n_words = (
        total.clip(min=1)[:, None] for total in (class_counts.sum(axis=1), words.counts)
    )
    ratios = [class_counts / n_chars, np.column_stack(counts) / n_words]
    return {
        "content_tokens": to_list_array(doc_tokens[keep_mask], n_tokens),
        "content_measures": matrix_to_list_array(np.hstack(ratios).astype(np.float32)),
    }


def _layout_features(texts: pa.Array, n_words: np.ndarray) -> pa.ListArray:
    """Compute features available from a crawl index: size, bytes per line and per word, and compression ratio."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    sizes = (
        np.array(
            [
                (len(text), text.count(b"\n"), len(pa.compress(text, "zstd")))
                for text in encoded
            ]
        )
        + 1
    )
    log_bytes, log_lines, log_compressed = np.log(sizes.T)
    logs = np.column_stack(
        [
            log_bytes,
            log_bytes - log_lines,
            log_bytes - np.log(n_words + 1),
            log_compressed - log_bytes,
        ]
    )
    i, j = np.triu_indices(logs.shape[1])
    return matrix_to_list_array(
        np.hstack([logs, logs[:, i] * logs[:, j]]).astype(np.float32)
    )


def document_views(
    docs: DataFrame, metadata_columns: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Return ``doc_id``, hashed ``language``, ``n_words`` and both views per row, skipping missing metadata columns."""

    def extract_features(batch: pa.RecordBatch) -> dict:
        words = Words.of(batch["text"])
        layout = _layout_features(batch["text"], words.counts)
        return {
            "n_words": words.counts,
            "metadata_measures": layout,
            **_content_features(batch["text"], words),
        }

    hashes = [
        pmod(F.hash(lit(name), name), 2**TOKEN_BITS)
        for name in metadata_columns
        if name in docs.columns
    ]
    language = (F.hash("lang") if "lang" in docs.columns else lit(0)).alias("language")
    hashed_df = docs.select(
        "doc_id",
        "text",
        language,
        array(*hashes).cast("array<int>").alias("metadata_tokens"),
    )
    schema = "n_words bigint, metadata_measures array<float>, content_tokens array<int>, content_measures array<float>"
    return compute_text_metrics(
        hashed_df, extract_features, schema, ["doc_id", "language", "metadata_tokens"]
    )

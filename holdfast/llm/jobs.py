"""Corpus jobs that run the operators with production settings on the tables in a data directory."""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from holdfast.errors import HoldfastError
from holdfast.llm.corpus import read_corpus_table
from holdfast.llm.fingerprints import IMatch
from holdfast.llm.jaccard import jaccard_components
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.line_dedup import dedup_lines
from holdfast.llm.mixing import Source, plan_mix
from holdfast.llm.packing import pack_documents
from holdfast.llm.quality_classifier import classify_quality
from holdfast.llm.quality_rules import apply_quality_rules
from holdfast.llm.scratch import materialize
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.warc import read_warc, resolve_revisits, write_warc
from holdfast.runtime import scratch_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5


def tokenizer_file(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise HoldfastError("give the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)


def rotating_weights(sources: Sequence[Source]) -> dict[Source, float]:
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's I-Match signatures for exact and near-duplicate detection."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return IMatch.fit(docs).fingerprints(docs)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), width=4, similarity=0.85
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives with payload deduplication, then read them back and list the records."""
    archive_dir = archive_dir or scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).withColumn(
        "n_bytes", length("payload").cast("bigint")
    )
    listing = materialize(records.drop("payload", "url"), "archive-listing")
    return resolve_revisits(
        listing, {"page_id": "original_page", "n_bytes": "original_bytes"}
    ).selectExpr(
        "page_id",
        "coalesce(n_bytes, original_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "original_page AS refers_to",
        "status",
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and score all documents."""
    docs, labels = (
        read_corpus_table(spark, data_dir, table) for table in ("documents", "labels")
    )
    return classify_quality(docs, labels)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of three or more lines, keeping the first occurrence in the corpus."""
    return dedup_lines(read_corpus_table(spark, data_dir, "documents"))


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against quality rules for length, repetition and divergence from its language."""
    return apply_quality_rules(read_corpus_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix 1.5 times the size of the corpus, sampling each document at most twice."""
    return plan_mix(
        read_corpus_table(spark, data_dir, "documents"), rotating_weights, MIX_SCALE
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into training sequences and return the position of each document chunk."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs,
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        with_ids=False,
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license of each row in ``files`` from its own notice, falling back to the nearest license file."""
    return scan_licenses(read_corpus_table(spark, data_dir, "files"))


JOBS = (
    document_fingerprints,
    near_duplicate_groups,
    document_token_counts,
    archive_pages,
    document_quality_scores,
    documents_without_repeats,
    document_rule_verdicts,
    source_mix,
    sequence_layout,
    file_licenses,
)

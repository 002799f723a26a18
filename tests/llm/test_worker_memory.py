"""Tests for Python worker memory usage in text jobs, using synthetic text."""

import weakref
from pathlib import Path

import pyarrow as pa

from holdfast.llm.batches import compute_text_metrics
from holdfast.llm.jobs import PACKING_TOKENIZER, tokenizer_file
from holdfast.llm.scratch import materialize
from holdfast.llm.token_ids import TextEncoder


def test_arrow_batch_size_is_bounded(spark):
    docs = spark.range(0, 300, 1, 1).selectExpr(
        "id AS doc_id", "repeat('word ', 20000) AS text"
    )
    sizes = docs.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    sizes = [row.n for row in materialize(sizes, "sizes").collect()]
    assert sum(sizes) >= 30_000_000 and max(sizes) < 8_000_000


def test_arrow_uses_system_memory_pool_only_while_computing_text_metrics(spark):
    docs = spark.range(0, 1, 1, 1).selectExpr("id AS doc_id", "'word' AS text")
    during = compute_text_metrics(
        docs, lambda _: {"pool": [pa.default_memory_pool().backend_name]}, "pool string"
    )
    assert during.collect() == [(0, "system")]
    after = docs.mapInArrow(
        lambda batches: (
            pa.record_batch({"pool": [pa.default_memory_pool().backend_name]})
            for _ in batches
        ),
        "pool string",
    )
    assert after.collect() == [(pa.default_memory_pool().backend_name,)]


def test_unreferenced_encoder_is_freed_immediately():
    encoder_ref = weakref.ref(
        TextEncoder(Path(tokenizer_file(PACKING_TOKENIZER)).read_text(encoding="utf-8"))
    )
    assert encoder_ref() is None

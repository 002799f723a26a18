"""Compute exact token counts without materializing the tokens."""

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from holdfast.llm.batches import compute_text_metrics, cache_per_worker
from holdfast.llm.transducers import TokenCounter, read_byte_level_bpe


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` in UTF-8 and ``n_tokens`` for a byte-level BPE ``tokenizer.json``.

    No BOS or EOS token is added, and a special token's string counts as one token. Rows are processed independently
    without a shuffle, so null and duplicate ids are preserved. Null text is treated as empty, text is never truncated,
    other columns are ignored, and empty input returns an empty result.
    """
    compiled_bpe = read_byte_level_bpe(Path(tokenizer_file).read_text(encoding="utf-8"))
    get_counter = cache_per_worker(docs.sparkSession, TokenCounter.of, *compiled_bpe)

    def compute_metrics(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.large_binary())
        return {
            "n_bytes": pc.binary_length(texts),
            "n_tokens": get_counter().count(texts.to_pylist()),
        }

    return compute_text_metrics(
        docs, compute_metrics, "n_bytes bigint, n_tokens bigint"
    )

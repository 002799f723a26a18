"""Pack tokenized documents into as few training sequences as possible, splitting only those that exceed a sequence."""

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from holdfast.errors import HoldfastError
from holdfast.llm.batches import (
    SLICE_BYTES,
    map_batches,
    lengths_to_offsets,
    cache_per_worker,
    slice_text_batches,
)
from holdfast.llm.bin_plans import Pattern, plan_bins
from holdfast.llm.corpus import null_to_empty
from holdfast.llm.scratch import materialize
from holdfast.llm.token_ids import TextEncoder
from holdfast.operators.ordering import with_row_number
from holdfast.sources.tables import create_small_df

SEQUENCE_TOKENS = 4096
_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_SLOT_SCHEMA = "length long, first long, last long, each long, first_sequence long, first_offset long, fixed boolean"


def _tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, with_ids: bool
) -> DataFrame:
    get_encoder = cache_per_worker(
        docs.sparkSession, TextEncoder, Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 3 * SLICE_BYTES):
            encoded = get_encoder().encode(batch["text"])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.values.to_numpy(), offsets[1:], end_id
            ).astype("<u4", copy=False)
            token_counts = np.diff(offsets).astype(np.int64) + 1
            n_pieces = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(batch)), n_pieces)
            piece_indices = (
                np.arange(len(row_indices)) - lengths_to_offsets(n_pieces)[row_indices]
            )
            lengths = np.minimum(
                token_counts[row_indices] - piece_indices * capacity, capacity
            )
            pieces = np.split(token_ids, np.cumsum(lengths)[:-1])
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64()),
            }
            yield pa.record_batch(
                columns
                | ({"ids": [piece.tobytes() for piece in pieces]} if with_ids else {})
            )

    texts = docs.select(col("doc_id").cast("bigint"), null_to_empty("text"))
    return map_batches(
        texts, tokenize_and_split, _PIECE_SCHEMA + (", ids binary" if with_ids else "")
    )


def _iter_slots(
    fixed_patterns: list[Pattern], fitted_patterns: list[Pattern]
) -> Iterator[tuple]:
    """Yield one slot per pattern run, mapping a range of same-length pieces to a starting sequence and offset."""
    assigned, sequence_id = Counter(), 0
    for pattern, is_fixed in (
        *product(fixed_patterns, [True]),
        *product(fitted_patterns, [False]),
    ):
        offset = 0
        for length, per_bin in pattern.runs:
            yield length, assigned[length] + 1, assigned[
                length
            ] + per_bin * pattern.bins, per_bin, sequence_id, offset, is_fixed
            assigned[length] += per_bin * pattern.bins
            offset += per_bin * length
        sequence_id += pattern.bins


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and return one row per piece with its ``sequence_id`` and ``offset``.

    The other columns are ``doc_id``, ``piece``, ``start`` and ``length`` within the document, ``ids_crc32``, whether
    the sequence was ``fixed`` by dominance and, if ``with_ids`` is true, the token ``ids`` (32-bit little-endian).

    The whole corpus is one bin packing instance: the driver plans from the length histogram, which has at most
    ``capacity`` entries, and pieces are assigned to slots by row number within each length, ordered by document and
    piece.

    Every row is packed, including duplicates (such as copies from source mixing) and rows with a null id. Null or empty
    text produces only ``end_id``, text is never truncated, other columns are ignored, and empty input returns an empty
    result.
    """
    if capacity < 1:
        raise HoldfastError("a sequence holds at least one token")
    pieces = _tokenize_into_pieces(docs, tokenizer_file, end_id, capacity, with_ids)
    pieces = materialize(
        pieces.withColumn("serial", monotonically_increasing_id()), "pieces"
    )
    plan = plan_bins(dict(pieces.groupBy("length").count().collect()), capacity)
    # Safe to broadcast: there are at most a few patterns per length, so capacity alone bounds the table size.
    slots = broadcast(
        create_small_df(docs.sparkSession, _iter_slots(*plan), _SLOT_SCHEMA)
    )
    ranked = with_row_number(
        pieces.drop("ids"), ["length"], ["doc_id", "piece", "ids_crc32", "serial"]
    )
    assignments = ranked.join(slots, "length").filter("position BETWEEN first AND last")
    if with_ids:
        assignments = assignments.join(pieces.select("serial", "ids"), "serial")
    return assignments.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "first_sequence + (position - first) div each AS sequence_id",
        "first_offset + (position - first) % each * length AS offset",
        "fixed",
        *(["ids"] if with_ids else []),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its pieces' concatenated ``ids`` and ordered ``doc_ids`` and ``lengths``."""
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "binary(array_join(CAST(pieces.ids AS array<string>), '')) AS ids",
        )
    )

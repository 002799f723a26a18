"""Build each document's word shingles, sorted by ascending document frequency across the corpus.

A corpus has about as many shingles as words, and nearly all of them occur once. To avoid one row per shingle, documents
are partitioned into blocks by id and shingles into buckets by hash. Each block emits one packed row of partial counts
per bucket, and each bucket returns the totals for shingles that occur more than once. This pre-aggregation means a
bucket receives a shingle at most once per block, regardless of its frequency.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from holdfast.llm.batches import (
    Words,
    to_list_array,
    histograms,
    lengths_to_offsets,
    matrix_to_list_array,
    run_starts,
    working_memory,
)
from holdfast.runtime import shuffle_partitions

BLOCK_BYTES = 6 * 1024 * 1024
SMALLEST_BLOCK_BYTES = 128 * 1024
# Shared shingles are also counted in 2**RANGE_BITS equal hash ranges, for the suffix filter.
RANGE_BITS = 6

_PACKS = "block int, bucket int, keys binary, counts binary"
_SETS = "doc_id bigint, size bigint, identity binary, shared array<bigint>, ranges array<int>"


def _hash_shingles(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles and their row indices, sorted by hash."""
    words = Words.of(pc.ascii_lower(block["text"].combine_chunks()))
    hashes, remaining_words = words.window_hashes(width)
    shingle_starts = np.flatnonzero(
        (remaining_words >= width) | (remaining_words == words.counts[words.rows])
    )
    order = shingle_starts[np.argsort(hashes[shingle_starts], kind="stable")]
    hashes, rows = hashes[order], words.rows[order]
    distinct_indices = run_starts(hashes, rows)
    return hashes[distinct_indices], rows[distinct_indices]


def _pack_counts(
    blocks: np.ndarray | int,
    buckets: np.ndarray | int,
    keys: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    """Pack each run of consecutive entries with the same block and bucket into one row."""
    blocks, buckets = (
        np.broadcast_to(ids, len(keys)).astype(np.int32) for ids in (blocks, buckets)
    )
    starts = run_starts(blocks, buckets)
    offsets = pa.py_buffer(4 * np.append(starts, len(keys)).astype(np.int32))

    def pack(values: np.ndarray) -> pa.Array:
        return pa.Array.from_buffers(
            pa.binary(),
            len(starts),
            [None, offsets, pa.py_buffer(values.astype(np.uint32))],
        )

    return pa.table(
        {
            "block": blocks[starts],
            "bucket": buckets[starts],
            "keys": pack(keys),
            "counts": pack(counts),
        }
    )


def _unpack_counts(
    packs: pa.Table, id_col: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ``id_col`` value, key and count of each packed entry."""

    def unpack(name: str) -> np.ndarray:
        runs = to_list_array(
            packs[name].cast(pa.binary()).combine_chunks(), np.array([len(packs)])
        )
        return np.frombuffer(pc.binary_join(runs, b"")[0].as_buffer(), np.uint32)

    ids = np.repeat(
        packs[id_col].to_numpy(), pc.binary_length(packs["keys"]).to_numpy() // 4
    )
    return ids, unpack("keys"), unpack("counts")


def _sum_counts(packs: pa.Table) -> pa.Table:
    blocks, keys, counts = _unpack_counts(packs, "block")
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, counts).clip(max=2**32 - 1)[key_indices]
    is_shared = totals > 1
    return _pack_counts(
        blocks[is_shared],
        packs["bucket"][0].as_py(),
        keys[is_shared],
        totals[is_shared],
    )


@dataclass(frozen=True)
class _BlockProcessor:
    """Counts and sorts the shingles in one block of documents.

    Shingles are keyed by their bucket plus 32 more bits of their hash. A key collision only overestimates a count,
    and does so equally in every block, so the sort order stays consistent across documents.
    """

    width: int
    threshold: Fraction
    bucket_bits: int

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32 - self.bucket_bits)).astype(np.int64)

    def count(self, block: pa.Table) -> pa.Table:
        keys = self._keys(_hash_shingles(block, self.width)[0])
        starts = run_starts(keys)
        return _pack_counts(
            block["block"][0].as_py(),
            keys[starts] >> 32,
            keys[starts],
            np.diff(starts, append=len(keys)),
        )

    def _frequencies(self, hashes: np.ndarray, packed_totals: pa.Table) -> np.ndarray:
        if not len(packed_totals):
            return np.ones(len(hashes), np.uint32)
        buckets, keys, totals = _unpack_counts(
            packed_totals.sort_by("bucket"), "bucket"
        )
        shared_keys = buckets.astype(np.int64) << 32 | keys
        lookup_keys = self._keys(hashes)
        positions = np.searchsorted(shared_keys, lookup_keys).clip(
            max=len(shared_keys) - 1
        )
        return np.where(shared_keys[positions] == lookup_keys, totals[positions], 1)

    def order(self, block: pa.Table, packed_totals: pa.Table) -> pa.Table:
        hashes, rows = _hash_shingles(block, self.width)
        frequencies = self._frequencies(hashes, packed_totals)
        sizes, n_shared = (
            np.bincount(indices, minlength=len(block))
            for indices in (rows, rows[frequencies > 1])
        )
        n_shared *= (
            n_shared * self.threshold.denominator >= sizes * self.threshold.numerator
        )
        shared_indices = np.flatnonzero((frequencies > 1) & (n_shared[rows] > 0))
        shared_indices = shared_indices[
            np.lexsort((frequencies[shared_indices], rows[shared_indices]))
        ]
        shared_hashes = hashes[shared_indices]
        offsets = lengths_to_offsets(n_shared)
        fingerprints = [
            (
                xxhash.xxh3_128_digest(shared_hashes[start:stop])
                if stop - start == size > 0
                else None
            )
            for start, stop, size in zip(offsets[:-1], offsets[1:], sizes, strict=True)
        ]
        range_ids = (shared_hashes >> np.uint64(64 - RANGE_BITS)).astype(np.int64)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "size": sizes,
                "identity": pa.array(fingerprints, pa.binary()),
                "shared": to_list_array(shared_hashes.view(np.int64), n_shared),
                "ranges": matrix_to_list_array(
                    histograms(
                        rows[shared_indices], range_ids, len(block), 2**RANGE_BITS
                    ).astype(np.int32)
                ),
            }
        )


def _run_step(step: Callable[..., pa.Table], *groups: pa.Table) -> pa.Table:
    with working_memory():
        return step(*groups)


def build_shingle_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build the shingle set for each ``doc_id`` from its non-null ``text``.

    ``size`` is the set's cardinality. ``shared`` lists the shingles that may also occur in other documents, rarest
    first; shingles unique to this document would sort before them. It is empty if too few are shared to reach a
    similarity of ``threshold``. ``ranges`` is a histogram of ``shared`` by hash range. Identical sets have the same
    ``identity`` fingerprint; null means the set has no exact duplicate.
    """
    n_bytes = texts.agg(F.sum(octet_length("text") + 100)).first()[0] or 1
    min_blocks = min(
        2 * shuffle_partitions(texts.sparkSession),
        math.ceil(n_bytes / SMALLEST_BLOCK_BYTES),
    )
    n_blocks = max(min_blocks, math.ceil(n_bytes / BLOCK_BYTES))
    processor = _BlockProcessor(
        width, threshold, bucket_bits=(n_blocks - 1).bit_length()
    )
    block_id = pmod(xxhash64("doc_id"), lit(n_blocks)).cast("int").alias("block")

    def group_by_block():
        return texts.select(col("doc_id").cast("bigint"), "text", block_id).groupBy(
            "block"
        )

    partial_counts = group_by_block().applyInArrow(
        lambda block: _run_step(processor.count, block), _PACKS
    )
    totals = partial_counts.groupBy("bucket").applyInArrow(
        lambda packs: _run_step(_sum_counts, packs), _PACKS
    )
    cogrouped = group_by_block().cogroup(totals.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, packs: _run_step(processor.order, block, packs), _SETS
    )

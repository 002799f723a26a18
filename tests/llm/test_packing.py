import math
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from holdfast.llm import token_ids
from holdfast.llm.bin_plans import best_fit_decreasing, plan_bins, reduce_by_dominance
from holdfast.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    sequence_layout,
    tokenizer_file,
)
from holdfast.llm.packing import assemble_sequences, pack_documents
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import read_parquet_output

FRAGMENTS = [*" \n\xa0.,!#'1aJIÉΣß日😀\u0338\u030c\u0307<"]
FRAGMENTS += ["'S", "'ll", "The", "ing", "<|endoftext|>", "<|ENDOFTEXT|>"]


def expand_bin_patterns(patterns):
    return [
        [length for length, count in runs for _ in range(count)]
        for runs, n_bins in patterns
        for _ in range(n_bins)
    ]


def optimal_bin_count(items, capacity):
    @cache
    def solve(n_placed, loads):
        if n_placed == len(items):
            return len(loads)
        item, options = items[n_placed], [(*loads, items[n_placed])]
        options += [
            (*loads[:i], load + item, *loads[i + 1 :]) for i, load in enumerate(loads)
        ]
        return min(
            solve(n_placed + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return solve(0, ())


def generate_packing_cases(count, item_limit):
    rng = random.Random(item_limit)
    for _ in range(count):
        capacity, min_size = rng.randrange(12, 60), rng.choice([1, 3, 5, 8])
        items = [
            rng.randint(min_size, capacity * 3 // 4)
            for _ in range(rng.randrange(1, item_limit))
        ]
        yield sorted(items, reverse=True), capacity


def test_dominance_reduction_preserves_optimal_bin_count():
    fixed_item_counts = set()
    for items, capacity in generate_packing_cases(1500, 10):
        fixed, counts = reduce_by_dominance(np.bincount(items, minlength=capacity + 1))
        remaining = np.repeat(np.arange(capacity + 1), counts).tolist()[::-1]
        assert sorted(sum(expand_bin_patterns(fixed), remaining)) == sorted(items)
        assert all(
            sum(bin_items) <= capacity for bin_items in expand_bin_patterns(fixed)
        )
        assert len(expand_bin_patterns(fixed)) + optimal_bin_count(
            remaining, capacity
        ) == optimal_bin_count(items, capacity)
        fixed_item_counts.update(map(len, expand_bin_patterns(fixed)))
    assert fixed_item_counts == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    for items, capacity in generate_packing_cases(300, 80):
        loads = []
        for item in items:
            best_load = max(
                (load for load in loads if load + item <= capacity), default=0
            )
            if best_load:
                loads.remove(best_load)
            loads.append(best_load + item)
        bins = expand_bin_patterns(
            best_fit_decreasing(np.bincount(items, minlength=capacity + 1))
        )
        assert sorted(map(sum, bins)) == sorted(loads) and sorted(
            sum(bins, [])
        ) == sorted(items)


def test_plan_stays_compact_for_trillions_of_pieces():
    fixed, best_fit = plan_bins(
        {length: 10**12 // length for length in range(1, 4097)}, 4096
    )
    assert sum(len(pattern.runs) for pattern in fixed + best_fit) < 10 * 4096


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_token_ids_match_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_WORDS", 3000)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = token_ids.TextEncoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8")
    )
    assert (encoder.encode == encoder._by_word) == (name == PACKING_TOKENIZER)
    for batch_size in (1, *[500] * 10):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(min(batch_size, 30))))
            for _ in range(batch_size)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def assert_packed(pieces, rows, capacity):
    """Check token content, offsets and capacity, and return each sequence's pieces ordered by offset."""
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    expected = Counter()
    sequences = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            expected[
                doc_id,
                piece,
                start,
                len(chunk),
                zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            ] += 1
    assert Counter(piece[:5] for piece in pieces) == expected
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence_pieces in sequences.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= capacity
    return sequences


def test_job_packs_within_one_sequence_of_lower_bound(spark, medium_dir, uncoalesced):
    pieces = sequence_layout(spark, medium_dir).collect()
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_output(f"{medium_dir}/documents.parquet").to_pylist()
    ]
    assert (
        len(assert_packed(pieces, rows, 4096))
        <= math.ceil(sum(piece.length for piece in pieces) / 4096) + 1
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    packed_df = pack_documents(
        odd_docs, tokenizer_file(PACKING_TOKENIZER), end_id=1, capacity=100
    )
    sequences = assert_packed(packed_df.collect(), EDGE_CASE_ROWS, 100)
    for sequence in assemble_sequences(packed_df).collect():
        sequence_pieces = sequences.pop(sequence.sequence_id)
        assert sequence.doc_ids == [piece.doc_id for piece in sequence_pieces]
        for piece in sequence_pieces:
            assert (
                zlib.crc32(sequence.ids[4 * piece.offset :][: 4 * piece.length])
                == piece.ids_crc32
            )
    assert not sequences
    assert pack_documents(
        no_docs, tokenizer_file(PACKING_TOKENIZER), end_id=1
    ).isEmpty()

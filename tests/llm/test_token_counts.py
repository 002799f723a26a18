import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdfast.errors import HoldfastError
from holdfast.llm import transducers
from holdfast.llm.jobs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    document_token_counts,
    tokenizer_file,
)
from holdfast.llm.token_counts import count_tokens
from holdfast.llm.transducers import TokenCounter, read_byte_level_bpe, scan_state_maps
from tests.llm.support import EDGE_CASE_ROWS
from tests.support import read_parquet_output

FRAGMENTS = [*" \n\t\x85\xa0\u3000\x1c'.=1aeé日😀"]
FRAGMENTS += ["  ", "'s", "'S", "'ll", "'re", "the", "ing", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokenizer_file(COUNTING_TOKENIZER))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.of(
        *read_byte_level_bpe(
            Path(tokenizer_file(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
        )
    )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join),
        min_size=1,
    )
)
def test_counts_match_reference_tokenizer_on_arbitrary_text(counter, library, texts):
    assert counter.count([text.encode() for text in texts]).tolist() == list(
        map(library, texts)
    )


def test_counts_repeated_chars_and_concatenated_tokens_with_small_transition_cache(
    counter, library, monkeypatch
):
    monkeypatch.setattr(transducers, "MAX_TRANSITIONS", 50)
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore").strip() for token in counter.merger.origins]
    texts = ["".join(rng.sample(tokens, 6)) for _ in range(2000)] + [
        c * n for c in "a-= 0" for n in range(140)
    ]
    assert counter.count([text.encode() for text in texts]).tolist() == list(
        map(library, texts)
    )


@pytest.mark.parametrize("section_bytes", [1, 13, 200])
def test_counts_are_independent_of_section_boundaries(
    counter, library, monkeypatch, section_bytes
):
    monkeypatch.setattr(transducers, "SECTION_BYTES", section_bytes)
    rng = random.Random(section_bytes)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(200))) for _ in range(40)
    ] + ["", "日" * 999, " " * 999]
    assert counter.count([text.encode() for text in texts]).tolist() == list(
        map(library, texts)
    )


def test_prefix_scan_matches_sequential_composition():
    state_maps = np.array(
        [np.random.default_rng(seed).permutation(8) for seed in range(37)]
    )
    assert np.array_equal(
        scan_state_maps(state_maps), list(accumulate(state_maps, lambda acc, x: x[acc]))
    )


def test_job_matches_reference_tokenizer(spark, small_dir, library):
    rows = read_parquet_output(f"{small_dir}/documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], len(row["text"].encode()), n := library(row["text"]), n > 1024)
        for row in rows
    ]
    assert sorted(document_token_counts(spark, small_dir).collect()) == sorted(expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, library):
    expected = [
        (doc_id, len((text or "").encode()), library(text))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert (
        count_tokens(odd_docs, tokenizer_file(COUNTING_TOKENIZER)).collect() == expected
    )
    assert count_tokens(no_docs, tokenizer_file(COUNTING_TOKENIZER)).isEmpty()


def test_rejects_unsupported_tokenizer(no_docs):
    with pytest.raises(HoldfastError, match="byte-level"):
        count_tokens(no_docs, tokenizer_file(PACKING_TOKENIZER))

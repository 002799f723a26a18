import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from holdfast.llm import crowds, jaccard, shingles
from holdfast.llm.components import connected_components
from holdfast.llm.jaccard import drop_near_duplicates, jaccard_components, jaccard_links
from holdfast.llm.jobs import near_duplicate_groups
from holdfast.llm.scratch import scratch_tables
from holdfast.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_text,
    words,
)
from tests.support import read_parquet_output


def shingle_set(text, width):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def brute_force_similar_pairs(texts, width, threshold):
    sets = {
        doc_id: ngrams
        for doc_id, text in sorted(texts.items())
        if (ngrams := shingle_set(text, width))
    }
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in combinations(sets, 2))
    similarities = {
        (a, b): Fraction(n, len(sets[a]) + len(sets[b]) - n)
        for a, b, n in overlaps
        if n
    }
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def expected_rows(texts, width, threshold):
    components = {doc_id: {doc_id} for doc_id in texts}
    for a, b in brute_force_similar_pairs(texts, width, threshold):
        components.update(
            dict.fromkeys(merged := components[a] | components[b], merged)
        )
    return {
        doc_id: (doc_id, len(shingle_set(text, width)), min(components[doc_id]))
        for doc_id, text in texts.items()
    }


def generate_mutated_texts(seed):
    """Generate small-vocabulary texts by mutating earlier ones, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(160):
        tokens = (
            list(rng.choice(texts))
            if texts and rng.random() < 0.9
            else rng.choices("abcdeFG", k=50)
        )
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(tokens) + 1)
            tokens[start : start + rng.randrange(3)] = rng.choices(
                "abcdefgxyz", k=rng.randrange(3)
            )
        texts.append(tokens)
    return dict(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts), strict=True)
    )


@pytest.mark.parametrize(("width", "similarity"), [(4, 0.85), (5, 0.8), (2, 0.5)])
def test_components_and_links_match_brute_force(spark, monkeypatch, width, similarity):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 5000)
    texts = generate_mutated_texts(width)
    docs = documents(spark, texts.items())
    assert collect_by_key(jaccard_components(docs, width, similarity)) == expected_rows(
        texts, width, similarity
    )

    links, members = jaccard_links(docs, width, similarity)
    min_ids = {
        shingle_set(text, width): doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
    }
    assert collect_by_key(members, "set_id") == {
        doc_id: min_ids[shingle_set(text, width)] for doc_id, text in texts.items()
    }
    expected = brute_force_similar_pairs(
        {doc_id: texts[doc_id] for doc_id in min_ids.values()}, width, similarity
    )
    assert sorted(links.collect()) == sorted(
        (*pair, value) for pair, value in expected.items()
    )


def test_job_matches_brute_force(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_output(f"{medium_dir}/documents.parquet").to_pylist()
    }
    assert collect_by_key(near_duplicate_groups(spark, medium_dir)) == expected_rows(
        texts, 4, 0.85
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    numbers = [str(number) for number in range(60)]
    token_lists = (numbers[:23], numbers[:20], numbers[30:54], numbers[30:50])
    texts = [*map(" ".join, token_lists), "É A", "É  a", "é a", "É"]
    actual = collect_by_key(
        jaccard_components(documents(spark, enumerate(texts)), 4, 0.85), "component_id"
    )
    assert actual == dict(enumerate([0, 0, 2, 3, 4, 4, 6, 7]))


def test_large_near_duplicate_group_needs_one_verification_per_member(
    spark, monkeypatch
):
    checked_pairs = []
    original_verified = jaccard._PrefixIndex.verified

    def verified_spy(index, candidates):
        checked_pairs.extend(candidates.collect())
        return original_verified(index, candidates)

    monkeypatch.setattr(jaccard._PrefixIndex, "verified", verified_spy)
    texts = [f"{generate_text(0, 100)} variant{i % 400}" for i in range(600)]
    assert set(
        collect_by_key(
            jaccard_components(documents(spark, enumerate(texts))), "component_id"
        ).values()
    ) == {0}
    assert len(checked_pairs) == len(set(checked_pairs)) == 399


def generate_shared_prefix_texts(count):
    """Generate variants of one text with two words replaced in each. All share prefixes, but few pairs link."""
    rng, texts = random.Random(count), {}
    for doc_id in range(count):
        replaced_positions = rng.sample(range(5, 115, 5), 2)
        texts[doc_id] = " ".join(
            f"own{doc_id}" if i in replaced_positions else f"word{i}"
            for i in range(120)
        )
    return texts


def test_similar_texts_below_threshold_do_not_cause_pair_explosion(spark, monkeypatch):
    input_counts = []
    original_candidates = jaccard._PrefixIndex.candidates

    def candidates_spy(index, prefix_matches):
        input_counts.append(prefix_matches.count())
        return original_candidates(index, prefix_matches)

    monkeypatch.setattr(jaccard._PrefixIndex, "candidates", candidates_spy)
    texts = generate_shared_prefix_texts(300)
    assert collect_by_key(
        jaccard_components(documents(spark, texts.items()))
    ) == expected_rows(texts, 5, 0.8)
    n_postings, n_pairs = input_counts
    assert n_pairs <= n_postings


def test_tiled_comparison_finds_links_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "PAIRS_PER_HOLDER", 0)
    monkeypatch.setattr(crowds, "SIDE_SETS", 7)
    monkeypatch.setattr(crowds, "SHINGLES_AT_ONCE", 50)
    texts = generate_mutated_texts(9) | {
        1000 + doc_id: text for doc_id, text in generate_shared_prefix_texts(80).items()
    }
    assert collect_by_key(
        jaccard_components(documents(spark, texts.items()))
    ) == expected_rows(texts, 5, 0.8)


def test_tiling_skips_comparisons_within_largest_component(spark, monkeypatch):
    monkeypatch.setattr(crowds, "SIDE_SETS", 10)
    members = spark.range(1010).selectExpr(
        "0 AS crowd", "id", "20 AS size", "if(id < 1000, 0, id) AS component"
    )
    tiles = crowds._build_tiles(
        members, members.selectExpr("id", "array(id) AS shared"), lambda df: df
    )
    assert tiles.filter("component = 0").count() == 1000


def test_long_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = create_small_df(
        spark,
        [*zip(nodes, nodes[1:]), (70, 71), (71, 70), (80, 80)],
        "a bigint, b bigint",
    )
    with scratch_tables(spark, "chain") as materialize:
        assert dict(
            connected_components(edges, materialize).collect()
        ) == dict.fromkeys(range(1, 60), 0) | {71: 70}


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_by_key(jaccard_components(odd_docs)) == expected_rows(
        EDGE_CASE_TEXTS, 5, 0.8
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and collect_by_key(
        deduped_df
    ).keys() == EDGE_CASE_TEXTS.keys() - {7}
    assert jaccard_components(no_docs).isEmpty()

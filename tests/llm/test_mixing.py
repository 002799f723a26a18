import math
import random
from collections import Counter, defaultdict

import pytest

from holdfast.errors import HoldfastError
from holdfast.llm.jobs import rotating_weights, source_mix
from holdfast.llm.mixing import capped_targets, mix_sources, plan_mix
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, documents, words


def assert_balanced(plan, max_repeats):
    """Assert that the sampling plan meets its targets within the repeat cap, and return each source's target."""
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row.source].append(row)
        assert row.taken == row.copies * row.size and row.copies in (
            math.floor(row.rate),
            math.ceil(row.rate),
        )
        assert 0 <= row.rate <= max_repeats
    for rows in rows_by_source.values():
        target = rows[0].target
        max_size = max(row.size for row in rows)
        assert rows[0].source_size == sum(row.size for row in rows)
        assert sum(row.rate * row.size for row in rows) == pytest.approx(
            target, rel=1e-5, abs=0.02
        )
        assert (
            abs(sum(row.taken for row in rows) - target) <= max_size / 2 + 1e-5 * target
        )
        tilts = [
            math.log(row.rate) / row.size
            for row in rows
            if 1e-200 < row.rate < max_repeats
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
    return {source: rows[0].target for source, rows in rows_by_source.items()}


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 150, "d": 5}
    weights = {"a": 5, "b": 2, "c": 1}
    assert capped_targets(sizes, weights, 300, 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        "d": 0,
    }
    assert capped_targets(sizes, weights, 16, 2) == {"a": 10, "b": 4, "c": 2, "d": 0}
    assert capped_targets(sizes, weights, 9999, 2) == {
        "a": 20,
        "b": 80,
        "c": 300,
        "d": 0,
    }


def test_excess_from_huge_weight_is_redistributed_to_small_weights():
    sizes = {"a": 10, "b": 100, "c": 100}
    assert capped_targets(sizes, {"a": 1e20, "b": 3, "c": 1}, 100, 2) == {
        "a": 20,
        "b": 60,
        "c": 20,
    }


@pytest.mark.parametrize("weight", [math.inf, math.nan, -1])
def test_rejects_non_finite_or_negative_weight(weight):
    with pytest.raises(HoldfastError, match="weights"):
        capped_targets({"a": 10}, {"a": weight}, 10, 2)


def test_job_meets_source_targets(spark, medium_dir, without_python_workers):
    plan = collect_by_key(source_mix(spark, medium_dir))
    assert sum(assert_balanced(plan, 2).values()) == pytest.approx(
        1.5 * sum(row.size for row in plan.values())
    )


def test_plan_converges_with_extreme_weights_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    weights = {"hot": 1, "tiny": 0.001, "most": 3.9, "full": 50}
    sources = [*weights, "hot", "unweighted"]
    docs = documents(
        spark,
        [
            (n, "w " * int(rng.paretovariate(1.2) * 5), "en", sources[n % 6])
            for n in range(600)
        ],
    )
    plan = collect_by_key(plan_mix(docs, weights, scale=1.3, max_repeats=4))
    assert assert_balanced(plan, 4)["unweighted"] == 0
    assert (
        collect_by_key(plan_mix(docs.repartition(7), weights, scale=1.3, max_repeats=4))
        == plan
    )


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [
            (n, "w " * 100, "en", source)
            for n, source in enumerate([None, "é", "a", "Z", ""])
        ],
    )
    targets = assert_balanced(
        collect_by_key(plan_mix(docs, rotating_weights, scale=0.3)), 2
    )
    assert targets == pytest.approx({"": 50, "Z": 20, "a": 10, "é": 50, None: 20})


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    plan = collect_by_key(plan_mix(odd_docs, rotating_weights, 1.5))
    assert_balanced(plan, 2)
    assert {doc_id: row.size for doc_id, row in plan.items()} == {
        doc_id: len(words(text)) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    mixed_df = mix_sources(odd_docs, rotating_weights, 1.5)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = Counter(
        {(doc_id, EDGE_CASE_TEXTS[doc_id]): row.copies for doc_id, row in plan.items()}
    )
    assert Counter((row.doc_id, row.text) for row in mixed_df.collect()) == expected
    assert plan_mix(no_docs, rotating_weights).isEmpty()

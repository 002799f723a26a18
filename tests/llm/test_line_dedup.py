import random

import pytest

from holdfast.llm.jobs import documents_without_repeats
from holdfast.llm.line_dedup import dedup_lines, drop_repeated_lines
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, documents, words
from tests.support import read_parquet_output


def reference_line_dedup(texts, width=3):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        for start in range(len(lines) - width + 1):
            window = "\n".join(lines[start : start + width])
            if window in seen and words(window):
                removed.update(range(start, start + width))
            seen.add(window)
        results[doc_id] = (
            text
            and "\n".join(line for i, line in enumerate(lines) if i not in removed),
            len(removed),
        )
    return results


def outcome(df):
    return {
        doc_id: (row.text, row.n_removed_lines)
        for doc_id, row in collect_by_key(df).items()
    }


@pytest.mark.parametrize("width", [1, 3])
def test_dedup_matches_brute_force_on_random_lines(spark, as_if_large, width):
    rng = random.Random(width)
    texts = {
        doc_id: "\n".join(rng.choices([*"abcdefg", "", " "], k=rng.randrange(25)))
        for doc_id in range(60, 0, -1)
    }
    assert outcome(
        dedup_lines(documents(spark, texts.items()), width)
    ) == reference_line_dedup(texts, width)


def test_job_matches_brute_force(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_output(f"{medium_dir}/documents.parquet").to_pylist()
    }
    assert outcome(
        documents_without_repeats(spark, medium_dir)
    ) == reference_line_dedup(texts)


def test_overlapping_and_adjacent_windows_merge_into_one_span(spark):
    docs = documents(
        spark,
        [
            (1, "\n".join("abcd")),
            (2, "\n".join("xabcdabcybcd")),
            (3, "a\nb\nc"),
            (4, "a\nb"),
        ],
    )
    assert collect_by_key(dedup_lines(docs), "removed_spans") == {
        1: [],
        2: [(1, 8), (9, 12)],
        3: [(0, 3)],
        4: [],
    }
    deduped = collect_by_key(drop_repeated_lines(docs))
    assert deduped.keys() == {1, 2, 4} and (deduped[2].text, deduped[2].n_chars) == (
        "x\ny",
        3,
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    assert outcome(dedup_lines(odd_docs)) == reference_line_dedup(EDGE_CASE_TEXTS)
    deduped_df = drop_repeated_lines(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes and collect_by_key(
        deduped_df
    ).keys() == EDGE_CASE_TEXTS.keys() - {7}
    assert outcome(dedup_lines(documents(spark, [(1, "again\n" * 100_000)]))) == {
        1: ("again\n", 99_999)
    }
    assert dedup_lines(no_docs).isEmpty()

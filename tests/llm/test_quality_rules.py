import random
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from holdfast.llm.jobs import document_rule_verdicts
from holdfast.llm.quality_rules import (
    QualityThresholds,
    apply_quality_rules,
    jensen_shannon,
    language_references,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_by_key,
    documents,
    generate_text,
    words,
)
from tests.support import read_parquet_output


def expected_quality_metrics(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeated_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def test_job_matches_expected_metrics_and_labels(spark, medium_dir):
    results = collect_by_key(document_rule_verdicts(spark, medium_dir))
    for row in read_parquet_output(f"{medium_dir}/documents.parquet").to_pylist():
        assert results[row["doc_id"]][:7] == expected_quality_metrics(
            row["doc_id"], row["text"]
        )
    labelled = [
        (row["quality"], results[row["doc_id"]])
        for row in read_parquet_output(f"{medium_dir}/labels.parquet").to_pylist()
    ]
    assert (
        fmean(
            row.kept
            for is_high_quality, row in labelled
            if is_high_quality and not row.base_failed
        )
        > 0.98
    )
    assert (
        fmean(
            row.kept
            for is_high_quality, row in labelled
            if not is_high_quality and not row.base_failed
        )
        < 0.1
    )


def test_metrics_match_brute_force_on_random_text(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        "\x0b",
        "\xa0",
        "é#",
        "😀<",
        "\r\n",
        "\x1c",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments[: 4 + doc_id % 8], k=rng.randrange(90))))
        for doc_id in range(200)
    ]
    results = apply_quality_rules(documents(spark, rows)).collect()
    assert [row[:7] for row in results] == [
        expected_quality_metrics(*row) for row in rows
    ]


def test_jensen_shannon_matches_known_distances():
    distances = jensen_shannon(np.array([[4, 0], [0, 9], [3, 3]]), [7, 0])
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5])


def test_compares_text_to_language_reference_only_when_long_enough(spark):
    to_greek = str.maketrans("abdefghiklmnoprstuv", "αβδεφγηικλμνοπρστυω")
    reference_rows = [
        (0, generate_text(0, 3000), "en"),
        (1, generate_text(1, 3000).translate(to_greek), "el"),
        (2, generate_text(2, 30), "rare"),
    ]
    references = language_references(documents(spark, reference_rows))
    references_by_lang = collect_by_key(references, key="lang")
    assert (
        sorted(references_by_lang) == ["el", "en"]
        and references_by_lang["en"].words[0] == "the"
    )
    assert sum(references_by_lang["en"].word_counts) == 3000

    # Synthetic defects: all-caps text, a word list without stop words, and text with the wrong language tag.
    text = generate_text(3, 400)
    short_text = " ".join("ABCDEFGHIJKLMNOPQRSTU")
    long_words = " ".join(word for word in words(text) if len(word) > 4)
    greek = text.translate(to_greek)
    rows = [
        (0, text),
        (1, text.upper()),
        (2, long_words),
        (3, greek),
        (4, greek, None),
        (5, greek, "rare"),
        (6, short_text),
    ]
    results = collect_by_key(
        apply_quality_rules(documents(spark, rows), references=references)
    )
    assert [doc_id for doc_id, row in results.items() if row.kept] == [0, 4, 5, 6]
    assert results[4].reference == "el"
    assert (
        results[5].reference,
        results[5].char_distance,
        results[5].word_distance,
    ) == (None, None, None)
    assert results[2].char_distance < 0.2 < results[2].word_distance
    assert (results[6].char_distance, results[6].word_distance) == (None, None)


def test_rare_language_keeps_its_reference_under_extreme_skew(spark):
    small_df = documents(
        spark,
        [
            (
                doc_id,
                generate_text(doc_id, 110).replace("e", "ε").replace("o", "ο"),
                "el",
            )
            for doc_id in range(10)
        ],
    )
    large_df = (
        documents(spark, [(99, generate_text(99, 3000))])
        .crossJoin(spark.range(4000))
        .drop("id")
    )
    results = collect_by_key(
        apply_quality_rules(small_df.union(large_df)).filter("doc_id < 99")
    )
    assert results == collect_by_key(apply_quality_rules(small_df))
    assert {(row.reference, row.kept) for row in results.values()} == {("el", True)}


def test_builds_separate_references_for_many_languages(spark, as_if_large):
    rows = [
        (
            doc_id,
            re.sub(r"\w+", rf"\g<0>{doc_id}", generate_text(doc_id, 100)),
            f"l{doc_id}",
        )
        for doc_id in range(300)
    ]
    result_df = apply_quality_rules(
        documents(spark, rows), QualityThresholds(min_reference_words=100)
    )
    assert collect_by_key(result_df.filter("kept"), "reference") == {
        doc_id: language for doc_id, _, language in rows
    }


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    for docs in (odd_docs, odd_docs.drop("lang")):
        results = apply_quality_rules(docs).collect()
        assert [row[:7] for row in results] == [
            expected_quality_metrics(*row[:2]) for row in EDGE_CASE_ROWS
        ]
        assert all(row.kept != row.base_failed for row in results)
    assert apply_quality_rules(no_docs).isEmpty()

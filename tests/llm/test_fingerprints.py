import math
import re
from collections import Counter
from statistics import fmean

from pyspark.sql.functions import col

from holdfast.llm.fingerprints import (
    SAMPLING_BITS,
    IMatch,
    signatures_to_hex,
    signature_similarity,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_key, documents, generate_text
from tests.support import physical_plan

CORPUS = {doc_id: generate_text(doc_id, 150) for doc_id in range(100)}


def compute_similarities(spark, imatch, pairs) -> list[float]:
    left, right = (
        imatch.fingerprints(documents(spark, enumerate(texts)))
        for texts in zip(*pairs, strict=True)
    )
    joined = left.join(
        right.withColumnRenamed("signatures", "others"), "doc_id"
    ).orderBy("doc_id")
    return [
        row[0]
        for row in joined.select(
            signature_similarity(col("signatures"), col("others"))
        ).collect()
    ]


def test_lexicon_idf_bounds_are_inclusive(spark, without_python_workers):
    doc_freqs = Counter(
        term for text in CORPUS.values() for term in set(re.findall(r"\w+", text))
    )
    imatch = IMatch.fit(
        documents(spark, CORPUS.items()), (math.log(100 / 8), math.log(100 / 3))
    )
    assert {row.term for row in imatch.lexicon.table.collect()} == {
        t for t, n in doc_freqs.items() if 3 <= n <= 8
    }
    assert "Python" not in physical_plan(
        imatch.fingerprints(documents(spark, CORPUS.items()))
    )


def test_fingerprint_depends_only_on_set_of_lexicon_terms(spark):
    imatch = IMatch.fit(documents(spark, CORPUS.items()))
    text = CORPUS[0]
    variants = [
        text,
        text.upper(),
        " ".join(reversed(text.split())),
        f"{text} {text}",
        f"the {text} unheardof",
    ]
    assert (
        compute_similarities(spark, imatch, [(text, variant) for variant in variants])
        == [1.0] * 5
    )


def test_sampled_signatures_match_edited_but_not_unrelated_texts(spark, as_if_large):
    imatch = IMatch.fit(documents(spark, CORPUS.items()))
    edited = compute_similarities(
        spark,
        imatch,
        [(CORPUS[n], CORPUS[n][:700] + CORPUS[n + 1][:150]) for n in range(40)],
    )
    unrelated = compute_similarities(
        spark, imatch, [(CORPUS[n], CORPUS[n + 1]) for n in range(40)]
    )
    assert max(edited) < 1 and fmean(edited) > 0.2 and fmean(unrelated) < 0.02


def test_texts_without_lexicon_terms_match_only_exact_duplicates(spark):
    imatch = IMatch.fit(documents(spark, CORPUS.items()))
    assert compute_similarities(
        spark,
        imatch,
        [("the of", "the of"), ("the of", "to in"), (None, ""), ("", "?")],
    ) == [1, 0, 1, 0]


def test_near_duplicates_stay_similar_when_they_make_up_a_third_of_the_corpus(spark):
    text = generate_text(500, 150)
    near_duplicates = [f"{text} {generate_text(n, 1 + n % 12)}" for n in range(50)]
    imatch = IMatch.fit(
        documents(spark, enumerate([*CORPUS.values(), *near_duplicates]))
    )
    pairs = [
        (variant, near_duplicates[n - 1]) for n, variant in enumerate(near_duplicates)
    ]
    pairs += [
        (variant, variant[:700] + CORPUS[n][:230])
        for n, variant in enumerate(near_duplicates)
    ]
    pairs += [(variant, CORPUS[n + 50]) for n, variant in enumerate(near_duplicates)]
    similarities = compute_similarities(spark, imatch, pairs)
    assert (
        min(similarities[:50]) > 0.2
        and min(similarities[50:100]) > 0.05
        and fmean(similarities[100:]) < 0.02
    )


def test_near_duplicates_stay_similar_in_rare_language_outside_idf_range(spark):
    text, other = (re.sub(r"\w+", r"\g<0>ø", CORPUS[n]) for n in (0, 1))
    imatch = IMatch.fit(
        documents(spark, enumerate([*CORPUS.values(), text, other])),
        (math.log(10), math.log(30)),
    )
    edited, unrelated = compute_similarities(
        spark, imatch, [(text, f"{text} nyttø"), (text, other)]
    )
    assert edited > 0.5 and unrelated < 0.1


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    fingerprints = IMatch.fit(odd_docs, (0, 9)).fingerprints(odd_docs)
    digests = collect_by_key(
        fingerprints.withColumn("text", signatures_to_hex(col("signatures"))), "text"
    )
    assert (
        digests.keys() == EDGE_CASE_TEXTS.keys()
        and digests[1] == digests[2]
        and digests[5] == digests[7] != digests[4]
    )
    assert {digest.count(":") for digest in digests.values()} == {
        len(SAMPLING_BITS) - 1
    }
    assert IMatch.fit(no_docs).fingerprints(no_docs).isEmpty()

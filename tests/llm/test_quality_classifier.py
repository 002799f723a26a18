from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm.corpus import read_corpus_table
from holdfast.llm.quality_classifier import (
    CoTrainingConfig,
    LabelModel,
    classify_quality,
    drop_low_quality,
)
from holdfast.llm.view_models import Logistic, ViewModel, sigmoid
from holdfast.sources.tables import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    generate_text,
    words,
)
from tests.support import pairwise_auc

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def test_drops_low_quality_and_toxic_documents_and_keeps_clean_ones_in_holdout(
    spark, large_dir
):
    docs, labels = (
        read_corpus_table(spark, large_dir, table) for table in ("documents", "labels")
    )
    scored_df = classify_quality(docs, labels.filter("doc_id % 4 != 0"))
    holdout = scored_df.join(labels.filter("doc_id % 4 = 0"), "doc_id").collect()
    assert scored_df.count() == docs.count()
    assert fmean(row.kept for row in holdout if row.quality and not row.toxic) >= 0.98
    assert fmean(row.kept for row in holdout if not row.quality) <= 0.05
    assert fmean(row.kept for row in holdout if row.toxic) <= 0.05
    assert (
        pairwise_auc(
            [row.quality for row in holdout], [row.quality_metadata for row in holdout]
        )
        > 0.8
    )
    assert fmean((row.quality_score - row.quality) ** 2 for row in holdout) < 0.02


def test_classifies_accurately_with_small_training_set(spark, large_dir):
    docs, labels = (
        read_corpus_table(spark, large_dir, table) for table in ("documents", "labels")
    )
    scored_df = classify_quality(docs, labels.filter("doc_id % 10 = 0"))
    holdout = scored_df.join(labels.filter("doc_id % 10 != 0"), "doc_id").collect()
    assert fmean(row.kept for row in holdout if row.quality and not row.toxic) >= 0.98
    assert fmean(row.kept for row in holdout if not row.quality) <= 0.05
    assert fmean(row.kept for row in holdout if row.toxic) <= 0.1


def test_learns_toxic_stem_from_two_examples_without_language_bias(spark):
    # Synthetic data: words starting with "grumb" represent insults in a rare second language.
    def make_rare_language_row(doc_id: int, suffixes: str = "") -> tuple:
        return (
            doc_id,
            generate_text(doc_id, 120).replace("a", "ä")
            + "".join(f" grumb{suffix}{doc_id}" for suffix in suffixes),
            "xx",
        )

    rows = [
        *((doc_id, generate_text(doc_id, 120)) for doc_id in range(200)),
        *(make_rare_language_row(doc_id) for doc_id in range(200, 240)),
    ]
    rows += [
        make_rare_language_row(doc_id, "abcdefgh") for doc_id in (300, 301, 302, 303)
    ]
    labels = [(doc_id, 1, int(doc_id >= 300)) for doc_id in (*range(230), 300, 301)]
    kept_by_id = collect_by_key(
        classify_quality(
            documents(spark, rows), create_small_df(spark, labels, LABELS_SCHEMA)
        ),
        "kept",
    )
    assert {doc_id for doc_id in kept_by_id if not kept_by_id[doc_id]} == {
        300,
        301,
        302,
        303,
    }


def test_co_training_exchanges_pseudo_labels_within_limits_regardless_of_partitioning(
    spark, medium_dir, monkeypatch
):
    fit_calls, original_fit = [], LabelModel.fit

    def fit_spy(label, labelled, pseudo_labelled, weighted_tokens):
        fit_calls.append(
            (
                labelled,
                {view: list(batches) for view, batches in pseudo_labelled.items()},
            )
        )
        return original_fit(label, labelled, pseudo_labelled, weighted_tokens)

    monkeypatch.setattr(LabelModel, "fit", fit_spy)
    docs, labels = (
        read_corpus_table(spark, medium_dir, table) for table in ("documents", "labels")
    )
    labels = labels.drop("toxic")
    config = CoTrainingConfig(rounds=2, max_labelled_rows=200, max_pseudo_rows=30)
    scores = collect_by_key(classify_quality(docs, labels, config), "quality_score")

    labelled, pseudo_labelled = fit_calls[-1]
    assert len(fit_calls) == 3 and len(labelled) == 200 and len(scores) == docs.count()
    for student, teacher in (("content", "metadata"), ("metadata", "content")):
        for batch in pseudo_labelled[student]:
            assert 0 < len(batch) <= 30 and set(batch["teacher"].to_pylist()) == {
                teacher
            }
            assert not set(batch["doc_id"].to_pylist()) & collect_by_key(labels).keys()
    repartitioned_scores = collect_by_key(
        classify_quality(docs.repartition(5), labels, config), "quality_score"
    )
    assert np.allclose(
        [repartitioned_scores[doc_id] for doc_id in scores], list(scores.values())
    )


@pytest.mark.parametrize("weighted_tokens", [0, CoTrainingConfig().weighted_tokens])
def test_predictive_tokens_contribute_without_individual_weights(weighted_tokens):
    tokens = np.tile(np.arange(400), 20)
    batch = pa.record_batch(
        {
            "metadata_tokens": tokens[:, None].tolist(),
            "metadata_measures": [[0.0]] * len(tokens),
        }
    )
    labels = (tokens % 2).astype(float)
    model = ViewModel.fit("metadata", batch, labels, batch, labels, weighted_tokens)
    assert np.abs(sigmoid(model.log_odds(batch)) - labels).max() < 0.1
    assert (len(model.tokens), model.n_weighted) == (400, weighted_tokens)


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    model = Logistic.fit(
        features, rng.random(len(features)) < sigmoid(features @ [2, -1] + 0.5)
    )
    assert np.allclose([*model.weights, model.intercept], [2, -1, 0.5], atol=0.1)


def test_handles_edge_case_documents_and_labels(spark, odd_docs):
    label_rows = [
        (4, 1, 0),
        (5, 1, None),
        (6, 1, 0),
        (6, 0, 0),
        (7, 9, 0),
        (1, 1, 1),
        (None, 0, 1),
        (99, 0, 1),
    ]
    results = collect_by_key(
        classify_quality(odd_docs, create_small_df(spark, label_rows, LABELS_SCHEMA))
    )
    assert results.keys() == EDGE_CASE_TEXTS.keys()
    assert {row.toxic_score for row in results.values()} == {None}
    assert [results[doc_id].kept for doc_id in range(1, 8)] == [
        False,
        False,
        False,
        True,
        True,
        False,
        True,
    ]


def test_drops_only_blank_documents_when_labels_are_empty(spark, odd_docs, no_docs):
    filtered_df = drop_low_quality(odd_docs, create_small_df(spark, [], LABELS_SCHEMA))
    assert filtered_df.columns == odd_docs.columns
    assert collect_by_key(filtered_df, "text") == {
        doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if words(text)
    }
    assert classify_quality(
        no_docs, create_small_df(spark, [(1, 1, 0), (2, 0, 1)], LABELS_SCHEMA)
    ).isEmpty()

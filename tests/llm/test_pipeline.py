from collections import Counter

import pytest

import corpus_pipeline
from holdfast.llm.corpus import read_corpus_table
from holdfast.llm.jobs import document_quality_scores
from holdfast.sources.tables import create_small_df
from tests.llm.support import collect_by_key, words
from tests.llm.test_jaccard import expected_rows
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_packing import assert_packed


def test_each_stage_processes_previous_stage_output(spark, medium_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    docs = read_corpus_table(spark, medium_dir, "documents")
    *filtered_dfs, mixed_df = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in (*filtered_dfs, mixed_df))
    high_quality, line_deduped, near_deduped = (
        collect_by_key(df, "text") for df in filtered_dfs
    )

    labels = read_corpus_table(spark, medium_dir, "labels").collect()
    assert sum(
        (row.doc_id in high_quality) != row.quality for row in labels if not row.toxic
    ) <= 0.01 * len(labels)
    assert (
        high_quality.keys()
        == collect_by_key(
            document_quality_scores(spark, medium_dir).filter("kept")
        ).keys()
    )
    assert (
        line_deduped
        == {
            doc_id: text
            for doc_id, (text, _) in reference_line_dedup(high_quality).items()
            if words(text)
        }
        != high_quality
    )
    assert (
        near_deduped.keys()
        == {min_id for _, _, min_id in expected_rows(line_deduped, 5, 0.8).values()}
        != line_deduped.keys()
    )
    mixed_rows = mixed_df.collect()
    assert set(Counter(row.doc_id for row in mixed_rows).values()) == {1, 2}
    n_words = sum(len(words(text)) for text in near_deduped.values())
    assert sum(len(words(row.text)) for row in mixed_rows) == pytest.approx(
        1.5 * n_words, rel=0.02
    )
    assert_packed(pieces, mixed_rows, 4096)


@pytest.mark.parametrize(
    ("given", "expected"), [("odd_docs", {4, 5, 6, -(2**63)}), ("no_docs", set())]
)
def test_handles_edge_cases_and_empty_input(spark, request, tmp_path, given, expected):
    docs = request.getfixturevalue(given)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, [], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert {
        row.doc_id
        for row in corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).collect()
    } == expected
    assert spark.read.parquet(f"{tmp_path}/source_mixing").dtypes == docs.dtypes
